"""The main text of web pages, read from the container that a host's pages agree on."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estante.llm.tasks import join_small, map_batches, texts

#: Elements that never hold the article's text.
DROPPED = frozenset("head nav header footer aside script style noscript template iframe object svg canvas button select textarea dialog menu".split())
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noscript iframe".split())
#: Words in a class or id that mark the same kinds of content.
MARKS = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer header
menu modal nav navbar navigation newsletter notice notices notification popup promo promoted recommended related reply replies share sharing sidebar
social sponsor sponsored subscribe toolbar widget""".split())
#: Inline elements are judged by these alone; their other marks style a word of the text.
ADVERTS = frozenset("ad ads advert adverts advertisement banner promo promoted sponsor sponsored".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong
sub sup time tt u var wbr""".split())
CONTAINERS = frozenset("html body form h1 div section article main td table tbody tr ul ol dl blockquote center details figure".split())
NEARLY_ALL = 0.9  # of a page's text
_tokens = re.compile(r"""(?s)<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)|[^<]+|<""")
_named = re.compile(r"""(?:^|\s)(class|id)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_parts = re.compile(r"[A-Za-z]+").findall
#: A class or id that names a list of reader comments or one of them, not one that says of a page that it has some.
_readers = re.compile(r"(?:^|\s)(?:comments?|repl(?:y|ies)|disqus)(?:[-_]?(?:area|body|box|container|content|list|section|text|thread|wrapper|[0-9]+))*(?:\s|$)", re.I)


class Element(NamedTuple):
    """An open element of a page."""

    tag: str
    path: str
    dropped: bool
    marks: tuple[int, ...]  # the marked elements that it is in, itself included
    around: tuple[int, ...] | None  # the marked elements around its article or main element, if it is in one
    header: bool = False  # in the header of an article, of which only the title is kept


class Block(NamedTuple):
    """A block of text and what its element says of it."""

    path: str
    text: str
    marks: tuple[int, ...]
    around: tuple[int, ...] | None


def after_element(page: str, tag: str, at: int) -> int | None:
    """Where the element ``tag`` whose content starts at ``at`` ends; None if it is never closed."""
    depth = 1
    for match in re.compile(f"<(/?){re.escape(tag)}(?=[\\s/>])[^>]*>", re.I).finditer(page, at):
        depth += -1 if match[1] else 1
        if not depth:
            return match.end()
    return None


def blocks(page: str) -> list[tuple[str, str]]:
    """The text blocks of a page outside dropped elements, each with the generalised path of its container.

    A path lists tags with the first class, digits removed, so pages made from one template share it.
    Forms and elements marked by class or id are dropped too, unless they wrap the article (see ``wrappers``).
    Reader comments and inline adverts always go; of an article's own header the title stays.
    """
    found: list[Block] = []
    text: list[str] = []
    stack: list[Element] = []
    marked = 0
    unclosed: set[str] = set()

    def end_block() -> None:
        if joined := " ".join(html.unescape("".join(text)).split()):
            found.append(Block(stack[-1].path, joined, stack[-1].marks, stack[-1].around) if stack else Block("", joined, (), None))
        text.clear()

    at = 0
    while match := _tokens.match(page, at):
        at = match.end()
        tag = (match[2] or match[5] or "").lower()
        if not tag:
            if not match[0].startswith(("<!", "<?")) and not (stack and stack[-1].dropped):
                text.append(match[0])
            continue
        closing, attributes = match[1] or match[4], match[3] or match[6] or ""
        names = {} if closing else {k.lower(): a or b or c for k, a, b, c in _named.findall(attributes)}
        marks_of = {part.lower() for name in names.values() for part in _parts(name)}
        if tag in INLINE:
            if marks_of & ADVERTS and tag not in VOID and tag not in unclosed:
                end = after_element(page, tag, at)
                if end is None:
                    unclosed.add(tag)
                at = end or at
            continue
        if tag == "br":
            text.append(" ")
            continue
        if not (stack and stack[-1].dropped):
            end_block()
        if closing:
            for k in range(len(stack) - 1, -1, -1):
                if stack[k].tag == tag:
                    del stack[k:]
                    break
            continue
        if stack and stack[-1].tag == "p":
            stack.pop()  # a new block ends an open paragraph
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else len(page)
        if tag in VOID or attributes.endswith("/") and tag not in CONTAINERS and tag not in DROPPED:
            continue
        parent = stack[-1] if stack else Element("", "", False, (), None)
        readers = tag not in ("html", "body", "main") and any(map(_readers.search, names.values()))
        title = tag == "h1" and parent.header
        header = tag == "header" and parent.around is not None and not parent.dropped or parent.header and tag not in DROPPED
        dropped, marks, around = (parent.dropped or tag in DROPPED or readers) and not title, parent.marks, parent.around
        if marks_of & MARKS or tag == "form":
            if tag not in ("html", "body", "article", "main"):
                marked += 1
                marks = (*marks, marked)
        elif tag in ("article", "main") and around is None:
            around = marks
        if tag in CONTAINERS or dropped or marks:
            words = _parts(names.get("class", ""))
            stack.append(Element(tag, f"{parent.path}/{tag}{'.' + words[0].lower() if words else ''}", dropped, marks, around, header))
    if not (stack and stack[-1].dropped):
        end_block()
    kept = wrappers(found)
    return [(block.path, block.text) for block in found if kept.issuperset(block.marks)]


def wrappers(found: list[Block]) -> set[int]:
    """The marked elements that wrap the article, such as ``<div class="content has-sidebar">``.

    They contain an article or main element, or most of the text: of the articles' if there are any, else of the page's.
    Inner elements are judged first, so a list of marked comments holds no text of its own.
    """
    kept = {mark for block in found for mark in block.around or ()}
    articles = any(block.around is not None for block in found)
    inside: dict[int, list[int]] = {}
    left = [len(block.text) if block.around is not None or not articles else 0 for block in found]
    for k, block in enumerate(found):
        for mark in block.marks:
            inside.setdefault(mark, []).append(k)
    total = sum(left)
    for mark in sorted(inside.keys() - kept, reverse=True):
        held = sum(left[k] for k in inside[mark])
        if 2 * held > total:
            kept.add(mark)
            continue
        total -= held
        for k in inside[mark]:
            left[k] = 0
    return kept


def container(path: str) -> str:
    """The container that a block speaks for: the outermost article or main element around it, else its own."""
    parts = path.split("/")
    for tag in ("article", "main"):
        for k, part in enumerate(parts):
            if part.split(".")[0] == tag:
                return "/".join(parts[:k + 1])
    return path


def within(path: str, outer: str) -> bool:
    return path == outer or path.startswith(outer + "/")


def container_scores(found: list[tuple[str, str]]) -> tuple[str, Counter]:
    """The best container of a page, and characters of text by container.

    With article or main elements, the one with the most text is best. Without, every element around a block counts:
    the innermost that holds nearly all text is best, widened until it holds the last h1 before that text too.
    """
    scores: Counter = Counter()
    if any(part.split(".")[0] in ("article", "main") for path, _ in found for part in path.split("/")):
        for path, text in found:
            scores[container(path)] += len(text)
        return min(scores, key=lambda p: (-scores[p], p)), scores
    for path, text in found:
        scores[path] += len(text)
        while path:
            path = path.rpartition("/")[0]
            scores[path] += len(text)
    best = min((p for p in scores if scores[p] >= NEARLY_ALL * scores[""]), key=lambda p: (-p.count("/"), p), default="")
    first = next((k for k, (path, _) in enumerate(found) if within(path, best)), 0)
    title = next((path for path, _ in reversed(found[:first]) if path.rpartition("/")[2].split(".")[0] == "h1"), best)
    while not within(title, best):
        best = best.rpartition("/")[0]
    return best, scores


def choose(best: str, scores: Counter, winners: list[str]) -> str:
    """The container to read a page from: its best one if that wins on its host, else the winner with most of its text.

    If the winners hold next to nothing of the page, it is made from a template of its own and its best container stands.
    """
    held = min((w for w in winners if w in scores), key=lambda w: (-scores[w], -w.count("/"), w), default=best)
    return best if best in winners or scores[held] < (1 - NEARLY_ALL) * max(scores.values(), default=0) else held


def main_texts(pages: DataFrame, broadcast_limit: int = 200_000, templates: int = 64) -> DataFrame:
    """page_id, url and text (the main text) of every row of ``pages``.

    Each page votes for its best container. On a host, those containers win that are best on half of the
    pages that have them (or else the one with most votes), so each template keeps its own; the ``templates`` commonest are kept. Every page is
    read again from a winner, or from its own best container if the winners hold next to none of its text. The winners are
    broadcast if there are at most ``broadcast_limit`` hosts, and joined otherwise.

    Reads page_id, url and html only. Null and empty pages have an empty text; pages without a
    url vote together; repeated rows are read each (and vote each); equal votes go to the path that sorts first. An
    empty table gives an empty one.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1)), F.lit("")).alias("host"))

    def vote(batch: pa.RecordBatch) -> pa.RecordBatch:
        held: Counter = Counter()
        votes: Counter = Counter()
        for host, page in zip(batch.column("host").to_pylist(), texts(batch, "html")):
            if found := blocks(page):
                best, scores = container_scores(found)
                held.update((host, path) for path in scores)
                votes[host, best] += 1
        return pa.RecordBatch.from_pydict({"host": pa.array([h for h, _ in held], pa.string()), "path": pa.array([p for _, p in held], pa.string()),
                                           "held": pa.array(list(held.values()), pa.int64()), "votes": pa.array([votes[k] for k in held], pa.int64())})

    votes = (map_batches(pages.select("host", "html"), vote, "host string, path string, held long, votes long")
             .groupBy("host", "path").agg(F.sum("held").alias("held"), F.sum("votes").alias("votes")).where("votes > 0")
             .withColumn("wins", F.col("votes") * 2 >= F.col("held")))
    order = Window.partitionBy("host").orderBy(F.desc("wins"), F.desc("votes"), "path")
    winners = (votes.withColumn("rank", F.row_number().over(order)).where((F.col("rank") <= templates) & (F.col("wins") | (F.col("rank") == 1)))
               .groupBy("host").agg(F.collect_list("path").alias("winners")))

    def extract(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for page, winners in zip(texts(batch, "html"), batch.column("winners").to_pylist()):
            found = blocks(page)
            best = choose(*container_scores(found), winners or [])
            out.append(" ".join(text for path, text in found if within(path, best)))
        return pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(out, pa.string())})

    known = join_small(pages, winners, "host", "left", broadcast_limit)
    return map_batches(known.select("page_id", "url", "html", "winners"), extract, "page_id long, url string, text string")


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article text of all pages and its length."""
    return main_texts(spark.read.parquet(f"{sf_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
