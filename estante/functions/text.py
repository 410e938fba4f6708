"""Text folding, slugs, file stems and word splitting as native Column expressions.

Spark has no Unicode normalisation function, so the folding tables are
generated here from Python's ``unicodedata`` (a rule, not a hand-made list) and
applied with ``translate``, which runs inside whole-stage codegen. Characters
whose folded form is longer than one character take a second, rarer path that
only strings containing such a character ever evaluate.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters replaced before accent folding, because compatibility decomposition
# leaves them alone: sharp s, ae and oe ligatures, o with stroke, l with
# stroke, d with stroke, and thorn.
PRE_FOLD = {
    "ß": "ss", "æ": "ae", "Æ": "AE", "œ": "oe", "Œ": "OE", "ø": "o", "Ø": "O",
    "ł": "l", "Ł": "L", "đ": "d", "Đ": "D", "þ": "th",
}

_SURROGATES = range(0xD800, 0xE000)


def _strip_marks(s: str) -> str:
    return "".join(ch for ch in s if not unicodedata.category(ch).startswith("M"))


@functools.cache
def _fold_tables() -> tuple[str, str, str, dict[str, str]]:
    """(from, to, deleted, expansions) for the accent fold.

    fold(c) = NFKD(pre(c)) without combining marks, computed per code point;
    decomposition works character by character, so the per-character table
    is exact for whole strings.
    """
    src, dst, gone, multi = [], [], [], {}
    for cp in range(sys.maxunicode + 1):
        if cp in _SURROGATES:
            continue
        c = chr(cp)
        folded = _strip_marks(unicodedata.normalize("NFKD", PRE_FOLD.get(c, c)))
        if folded == c:
            continue
        if len(folded) == 1:
            src.append(c)
            dst.append(folded)
        elif not folded:
            gone.append(c)
        else:
            multi[c] = folded
    return "".join(src), "".join(dst), "".join(gone), multi


@functools.cache
def _ascii_clean_table() -> tuple[str, str]:
    """Characters whose canonical decomposition without marks is one ASCII letter or digit."""
    src, dst = [], []
    for cp in range(0x80, sys.maxunicode + 1):
        if cp in _SURROGATES:
            continue
        c = chr(cp)
        base = _strip_marks(unicodedata.normalize("NFD", c))
        if len(base) == 1 and base.isascii() and base.isalnum():
            src.append(c)
            dst.append(base)
    return "".join(src), "".join(dst)


@functools.cache
def _expansion_map_and_class():
    _, _, _, multi = _fold_tables()
    # Hangul syllables (U+AC00-U+D7A3) decompose by arithmetic, in _split_hangul,
    # so their 11,172 entries need not travel with every query.
    keys = sorted(k for k in multi if not 0xAC00 <= ord(k) <= 0xD7A3)
    # One string literal, split into a map once by constant folding.
    text = "\x01".join(f"{k}\x02{multi[k]}" for k in keys)
    return text, "".join(keys)


_LITERALS: dict = {}


def _fold_literals() -> tuple[Column, Column, Column, Column]:
    """The fold tables as literal Columns, built once per Spark context.

    The tables are large; sending them to the JVM for every use would dominate
    the cost of planning a query that folds several columns.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    key = id(sc)
    if key not in _LITERALS:
        src, dst, gone, _ = _fold_tables()
        expansion_text, expansion_keys = _expansion_map_and_class()
        expansions = F.str_to_map(F.lit(expansion_text), F.lit("\x01"), F.lit("\x02"))
        _LITERALS.clear()
        _LITERALS[key] = (F.lit(src + gone), F.lit(dst), expansions, F.lit(expansion_keys))
    return _LITERALS[key]


def _split_hangul(c: Column) -> Column:
    """Hangul syllables as their letters: 588 syllables for each initial, 28 for each vowel in it, finals from 1."""
    initials, vowels, finals = ("".join(map(chr, range(start, start + n))) for start, n in ((0x1100, 19), (0x1161, 21), (0x11A8, 27)))

    def letters(ch: Column) -> Column:
        place = F.ascii(ch) - 0xAC00
        letter = lambda among, at: F.substr(F.lit(among), at.cast("int"), F.lit(1))
        final = F.when(place % 28 > 0, letter(finals, place % 28)).otherwise("")
        return F.when(ch.between("\uac00", "\ud7a3"), F.concat(
            letter(initials, F.floor(place / 588) + 1), letter(vowels, F.floor(place % 588 / 28) + 1), final)).otherwise(ch)

    return F.when(F.rlike(c, F.lit("[\uac00-\ud7a3]")), F.array_join(F.transform(F.split(c, ""), letters), "")).otherwise(c)


def fold(col: Column | str) -> Column:
    """Accent fold: the fixed pre-replacements, then NFKD without combining marks.

    Case, white space and punctuation are kept. Folding is idempotent, and
    composed and decomposed spellings fold alike.
    """
    c = F.col(col) if isinstance(col, str) else col
    matching, replacing, expansions, expansion_keys = _fold_literals()
    # Deleting the expanding characters is a table lookup per character, much
    # cheaper than a regular expression over thousands of ranges.
    has_expansion = F.length(F.call_function("translate", c, expansion_keys, F.lit(""))) < F.length(c)
    expanded = F.when(
        has_expansion,
        F.array_join(
            F.transform(F.split(c, ""), lambda ch: F.coalesce(F.try_element_at(expansions, ch), ch)), ""
        ),
    ).otherwise(c)
    return F.call_function("translate", _split_hangul(expanded), matching, replacing)


def slugify(col: Column | str) -> Column:
    """Fold, turn each run of characters outside a-z, A-Z, 0-9 into one '-', lowercase.

    Ends are not trimmed, so leading or trailing separators survive as '-'.
    """
    return F.lower(F.regexp_replace(fold(col), "[^a-zA-Z0-9]+", "-"))


def author_slug(last_name: Column | str, name: Column | str) -> Column:
    """Slug of ``last_name + '-' + name``, joined before replacing; a null name gives null."""
    ln = F.col(last_name) if isinstance(last_name, str) else last_name
    nm = F.col(name) if isinstance(name, str) else name
    return slugify(F.concat(ln, F.lit("-"), nm))


def book_base_slug(last_name: Column, name: Column, short_title: Column) -> Column:
    """Base slug of a book: slug parts joined after replacing, title alone without an author."""
    with_author = F.concat(slugify(last_name), F.lit("-"), slugify(F.coalesce(name, F.lit(""))),
                           F.lit("-"), slugify(short_title))
    return F.when(last_name.isNull(), slugify(short_title)).otherwise(with_author)


def clean_string(col: Column | str) -> Column:
    """ASCII file-name part: drop accents, delete all but ASCII letters, digits and
    spaces, then turn each space into '_'. Case is kept; letters with no
    decomposition (such as 'ß') vanish."""
    c = F.col(col) if isinstance(col, str) else col
    src, dst = _ascii_clean_table()
    kept = F.regexp_replace(F.translate(c, src, dst), "[^A-Za-z0-9 ]", "")
    return F.translate(kept, " ", "_")


def file_stem(last_name: Column, name: Column, short_title: Column) -> Column:
    """``Last_Name-Title`` from cleaned parts, or ``Last-Title`` when the name is empty."""
    has_name = F.coalesce(name, F.lit("")) != ""
    return F.when(
        has_name,
        F.concat(clean_string(last_name), F.lit("_"), clean_string(name), F.lit("-"), clean_string(short_title)),
    ).otherwise(F.concat(clean_string(last_name), F.lit("-"), clean_string(short_title)))


def strip_control(col: Column | str) -> Column:
    """Remove code points 0-31 and 127, nothing else."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, "[\\x00-\\x1F\\x7F]", "")


def words(col: Column | str) -> Column:
    """Maximal runs of letters and digits after folding accents and lowercasing."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_extract_all(F.lower(fold(c)), F.lit("[\\p{L}\\p{Nd}]+"), 0)


def python_fold(s: str) -> str:
    """The same fold in plain Python, for query arguments handled on the client."""
    return "".join(_strip_marks(unicodedata.normalize("NFKD", PRE_FOLD.get(ch, ch))) for ch in s)
