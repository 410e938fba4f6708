"""Page templates that hide an article's text, and the order of secrets. All pages and credentials are made up."""

import hashlib
import random
import re

from estante.llm.html_text import blocks, main_texts
from estante.llm.secret_scan import scan_documents

LONG = "The harbour was rebuilt after the storm and the old cranes went to the museum. " * 3


def kept(page):
    return " ".join(text for _, text in blocks(page))


def test_an_article_inside_the_form_of_the_page_stays(spark):
    page = f"<body><form action=/><div id=search>Search</div><article><p>{LONG}</p></article></form><form><p>Write to us</p></form></body>"
    plain = f"<body><form action=/><div><h1>Title</h1><p>{LONG}</p></div></form><form><p>Write to us</p></form></body>"
    rows = spark.createDataFrame([(1, "http://a/", page, 7), (2, "http://b/", plain, 7)], "page_id long, url string, html string, text int")
    assert {r.page_id: r.text for r in main_texts(rows).collect()} == {1: LONG.strip(), 2: "Title " + LONG.strip()}


def test_inline_adverts_go_and_other_inline_marks_stay():
    assert kept("<article><p>One <span class='advert'>buy <span>this</span> now</span>two <b class=share>three</b></p></article>") == "One two three"
    assert kept("<p>a <i class=ad>b <i class=ad>c") == "a b c"  # never closed


def test_long_reader_comments_go():
    comments = f"<div class='comments'><article class='comment'><p>{LONG * 4}</p></article></div>"
    assert kept(f"<article><p>{LONG}</p>{comments}</article>") == LONG.strip()
    assert kept(f"<div class='post comments-open'><p>{LONG}</p></div>{comments}") == LONG.strip()


def test_an_article_keeps_the_title_of_its_header():
    page = f"<header><h1>Site</h1></header><article><header><nav><h1>Menu</h1></nav><h1>Title</h1><p>by a reader</p></header><p>{LONG}</p></article>"
    assert kept(page) == "Title " + LONG.strip()


def test_a_very_long_page():
    assert len(kept("<article>" + f"<p>{LONG}<span class=ad>x" * 20_000)) > 20_000 * len(LONG)


def base_spans(text):
    """The three plain patterns, read one by one."""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_secrets_come_in_the_order_of_the_text(spark, tmp_path):
    draw = random.Random(3)
    live = "Zx9-Qw7_Lm5.Rt3"
    parts = ["password=short", "Secret: 'abcdefABCDEF12'", "AKIA" + "Q7" * 8, "0123456789abcdef0", "api_key = deadbeefdeadbeef00", "日本 text", "token=" + live, live, "AKIASHORT", "\n"]
    rows = [(k, " ".join(draw.choices(parts, k=12)), f"s{k}") for k in range(60)] + [(90, None, "s"), (91, "", None), (92, live + " token: 0123456789abcdef0 " + live, "s1")]
    # Every document has an owner of its own, so the values would all look copied but for this one.
    rows = [(i, t and (t if i in (7, 92) else t.replace(live, "x")), s) for i, t, s in rows]
    rows[7] = (7, f"token={live} then {live} and 0123456789abcdef0 {live}", "s7")
    spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, spans int").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r.doc_id: r for r in scan_documents(spark, str(tmp_path)).collect()}
    for i, text, _ in rows:
        expected = base_spans(text or "")
        assert found[i].base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        spans = found[i].spans.split(",") if found[i].spans else []
        assert [s for s in spans if s.split(":")[0] in ("assign", "access", "hex")] == expected
        starts = [int(s.split(":")[1]) for s in spans]
        assert starts == sorted(starts)
    kinds = [s.split(":")[0] for s in found[7].spans.split(",")]
    assert kinds == ["assign", "repeat", "hex", "repeat"] and found[92].spans.startswith("repeat:0:")
