"""Column functions: folding, slugs, stems, cleaning, client addresses, routes, query strings."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from estante.functions import text as X
from estante.functions import web
from estante.functions.stemmer import stem


def one(spark, col, value, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("x")).first()["x"]


@pytest.mark.parametrize("raw,folded", [
    ("Teoría", "Teoria"), (unicodedata.normalize("NFD", "Teoría"), "Teoria"), ("Ñandú", "Nandu"),
    ("Straße", "Strasse"), ("Æsir œuvre", "AEsir oeuvre"), ("Łódź", "Lodz"), ("þorn", "thorn"),
    ("¼ ﬁn", "1⁄4 fin"), ("¿Qué?", "¿Que?"),
])
def test_fold(spark, raw, folded):
    assert one(spark, X.fold(F.col("s")), raw) == folded
    assert X.python_fold(raw) == folded
    assert one(spark, X.fold(X.fold(F.col("s"))), raw) == folded


def test_fold_keeps_null(spark):
    assert one(spark, X.fold(F.col("s")), None) is None


def test_slugs(spark):
    assert one(spark, X.author_slug(F.lit("de la Cruz"), F.col("s")), "Óscar") == "de-la-cruz-oscar"
    assert one(spark, X.author_slug(F.lit("Homero"), F.col("s")), "") == "homero-"
    assert one(spark, X.author_slug(F.lit("Homero"), F.col("s")), None) is None
    assert one(spark, X.slugify(F.col("s")), "Fondo & Cía.") == "fondo-cia-"
    base = X.book_base_slug(F.lit("Muñoz"), F.lit("Ana"), F.col("s"))
    assert one(spark, base, "¿Libros?") == "munoz-ana--libros-"
    assert one(spark, X.book_base_slug(F.lit(None).cast("string"), F.lit("x"), F.col("s")), "Mundo") == "mundo"


def test_clean_string_and_stem(spark):
    assert one(spark, X.clean_string(F.col("s")), "Straße  A-B") == "Strae__AB"
    stem_col = X.file_stem(F.lit("García Márquez"), F.lit("Gabriel"), F.col("s"))
    assert one(spark, stem_col, "La guerra") == "Garcia_Marquez_Gabriel-La_guerra"
    assert one(spark, X.file_stem(F.lit("Homero"), F.lit(""), F.col("s")), "Ilíada") == "Homero-Iliada"


def test_words(spark):
    assert one(spark, X.words(F.col("s")), "¿Qué pasó, Ñandú 2?") == ["que", "paso", "nandu", "2"]


@pytest.mark.parametrize("a,b", [("historia", "historias"), ("guerra", "guerras"), ("libro", "libros"),
                                 ("nino", "ninos"), ("teoria", "teorias")])
def test_singular_and_plural_share_a_stem(a, b):
    assert stem(a) == stem(b)


@pytest.mark.parametrize("word,expected", [
    ("historias", "histori"), ("independencia", "independent"), ("corriendo", "corr"), ("cancion", "cancion"),
    ("rapidamente", "rapid"), ("logica", "logic"), ("ciudad", "ciud"), ("ciudades", "ciudad"),
])
def test_known_stems(word, expected):
    assert stem(word) == expected


@pytest.mark.parametrize("real,fwd,remote,client", [
    ("1.2.3.4", "9.9.9.9", "5.5.5.5:1", "1.2.3.4"),
    (None, " 10.1.2.3 , 172.16.0.4", "5.5.5.5:1", "10.1.2.3"),
    ("", "  ", "5.5.5.5:1", ""),
    (None, None, "[2001:db8::5]:443", "2001:db8::5"),
    (None, "", "192.0.2.10:50030", "192.0.2.10"),
    (None, None, "@", "@"),
    (None, None, "2001:db8::5", "2001:db8::5"),
    (None, None, "host:", "host"),
])
def test_client_ip(spark, real, fwd, remote, client):
    df = spark.createDataFrame([(real, fwd, remote)], "real_ip string, forwarded_for string, remote_addr string")
    assert df.select(web.client_ip().alias("c")).first()["c"] == client


@pytest.mark.parametrize("method,path,route", [
    ("GET", "/v1/books?page=2", "GET /v1/books"), ("GET", "/v1/books/abc", "GET /v1/books/:slug"),
    ("GET", "/v1/books/", "unmatched"), ("DELETE", "/v1/authors/7", "DELETE /v1/authors/:id"),
    ("PUT", "/v1/users/activated", "PUT /v1/users/activated"), ("OPTIONS", "/v1/books", "unmatched"),
])
def test_routes(spark, method, path, route):
    df = spark.createDataFrame([(method, path)], "method string, path string")
    assert df.select(web.route().alias("r")).first()["r"] == route


def test_query_arguments(spark):
    df = spark.createDataFrame([("/v1/books?title=ni%C3%B1os+y&page=&page=3&bad=%zz&tags=a,,b",)], "path string")
    pairs = web.query_pairs(web.query_string())
    row = df.select(web.query_arg(pairs, "title").alias("t"), web.query_arg(pairs, "page").alias("p"),
                    web.query_arg(pairs, "tags").alias("g"), web.query_arg(pairs, "bad").alias("b")).first()
    assert (row.t, row.p, row.g, row.b) == ("niños y", None, "a,,b", None)
