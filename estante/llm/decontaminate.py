"""Benchmark questions inside documents, found even when numbers, names or units were exchanged."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import TEXT_ROWS, Memo, map_batches, texts, window_hashes
from estante.sources.storage import checkpointed

#: Words that name a unit when they follow a number.
UNITS = frozenset("""mm cm m km in ft yd mi mg g kg t lb oz ml cl l s sec min h hr hours days weeks months years k c f v w kw kwh j kj cal
percent dollars euros cents usd eur gbp miles metres meters feet inches litres liters grams kilograms kilometres kilometers pounds
seconds minutes hour day week month year degrees""".split())
#: Bits of a token that say what it may stand for; its hash fills the others.
CAPITAL, ENDS, UNIT, NUMBER, FLAGS = 1, 2, 4, 8, 15
NAME_SLOT, UNIT_SLOT, NUMBER_SLOT = (np.uint64(k) for k in (16, 32, 48))
_core = re.compile(r"[\W_]+").sub


class Match(NamedTuple):
    """A window that a document and an item share."""

    at: int  # in the document
    place: int  # in the item
    window: int
    pairs: tuple[tuple[int, int], ...]  # the item's values and what stands for them


def describe_word(word: str) -> int:
    """A word's hash (case and punctuation aside) and its flags; 0 if it is punctuation only."""
    core = _core("", word)
    if not core:
        return 0
    flags = CAPITAL * core[0].isupper() | ENDS * (word.rstrip("\"')]*#$%&")[-1:] in {".", "!", "?", ":"})
    flags |= UNIT * (core.lower() in UNITS) | NUMBER * core[0].isdigit()
    return max(1 << 10, xxhash.xxh64_intdigest(core.lower())) & ~FLAGS | flags


def template(text: str, memo: Memo) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of a text with numbers, names and units as typed placeholders, and the values that stood there (else 0).

    A name is a capitalised word inside a sentence; a unit follows a number.
    """
    memo.trim()
    words = text.split()
    tokens = np.fromiter(map(memo.__getitem__, words), np.uint64, len(words))
    tokens = tokens[tokens != 0]
    has = lambda flag: (tokens & np.uint64(flag)) != 0
    after = lambda flags, first: np.concatenate([[first], flags[:-1]])[:len(tokens)].astype(bool)
    value = tokens & ~np.uint64(FLAGS)
    number, name = has(NUMBER), has(CAPITAL) & ~after(has(ENDS), True)
    unit = has(UNIT) & after(number, False)
    slots = np.select([number, unit, name], [NUMBER_SLOT, UNIT_SLOT, NAME_SLOT], value)
    return slots, np.where(slots == value, np.uint64(0), value)


def windows(docs: DataFrame, key: str, size: int, wanted=None) -> DataFrame:
    """key, window (hash), at (its place) and slots (the values under its placeholders) of each template window, once per row.

    Places count the windows of a text in order; the high bits tell different texts with one key apart.
    ``wanted``: a broadcast sorted array of window hashes; others are left out at once.
    """
    memo = Memo(describe_word)

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes, places, slots = [], [], [], []
        for i, text in enumerate(texts(batch)):
            tokens, values = template(text, memo)
            found = window_hashes(tokens, size)
            span = min(size, len(tokens))
            fixed = np.concatenate([[0], np.cumsum(values == 0)])
            kept = np.flatnonzero(fixed[span:] > fixed[:len(fixed) - span])[:len(found)]  # placeholders alone are no template
            if wanted is None:
                which = np.arange(len(kept))
            elif len(wanted.value):
                place = np.minimum(np.searchsorted(wanted.value, found[kept]), len(wanted.value) - 1)
                which = np.flatnonzero(wanted.value[place] == found[kept])
            else:
                which = []
            first = (xxhash.xxh64_intdigest(text) >> 33 << 32) if len(which) else 0
            for n in which:
                k = kept[n]
                under = values[k:k + span]
                rows.append(i)
                hashes.append(found[k])
                places.append(first + int(n))
                slots.append(under[under != 0].view(np.int64).tolist())
        return pa.RecordBatch.from_pydict({
            key: batch.column(key).take(pa.array(rows, pa.int64())), "window": pa.array(np.array(hashes, np.uint64).view(np.int64)),
            "at": pa.array(places, pa.int64()), "slots": pa.array(slots, pa.list_(pa.int64()))})

    return map_batches(docs.select(F.col(key).cast("long"), "text"), cut, f"{key} long, window long, at long, slots array<long>", TEXT_ROWS).distinct()


def agreement(votes: list[Match], others: list[Match] = ()) -> tuple[int, bool]:
    """How many windows fit one exchange of values, and whether that exchange alters any.

    Each value of the item stands for its commonest counterpart in ``votes``. Values that
    have none there take the first one that ``others`` give.
    """
    counts: dict[int, Counter] = defaultdict(Counter)
    for match in votes:
        for asked, value in match.pairs:
            counts[asked][value] += 1
    stands_for = {asked: max(found, key=lambda v: (found[v], v)) for asked, found in counts.items()}
    windows_found, altered = set(), any(a != b for a, b in stands_for.items())
    for match in chain(votes, others):
        exchange = dict(match.pairs) | stands_for
        if all(exchange[asked] == value for asked, value in match.pairs):
            windows_found.add(match.window)
            stands_for = exchange
            altered = altered or any(a != b for a, b in match.pairs)
    return len(windows_found), altered


def best_copy(matches: list[Match], total: int) -> tuple[int, bool]:
    """The most windows that one copy of an item holds in a document, and whether its values were exchanged.

    Windows of one copy keep their distance from its beginning, but for words put in or left out. So
    every beginning is tried with an exchange of its own, completed by the windows whose
    beginnings lie within an item's length, nearest first. The document as a whole is tried too, for copies in distant pieces.
    """
    best = agreement(matches)
    starts: dict[int, list[Match]] = defaultdict(list)
    for match in matches:
        starts[match.at - match.place].append(match)
    order = sorted(starts)
    reach = max(m.place for m in matches) + 1
    for start in order:
        if best == (total, False):
            break
        near = order[bisect_left(order, start - reach):bisect_right(order, start + reach)]
        near.sort(key=lambda s: abs(s - start))
        best = max(best, agreement(starts[start], [m for s in near[1:] for m in starts[s]]), key=lambda found: (found[0], not found[1]))
    return best


def longest_run(matches: list[Match]) -> int:
    """The most windows that follow each other in both document and item, under one exchange of values."""
    longest = length = 0
    exchange: dict[int, int] = {}
    last = (-1, -1)
    for match in sorted(matches, key=lambda m: (m.at - m.place, m.at)):
        follows = (match.at - 1, match.place - 1) == last
        if not follows or any(exchange.get(asked, value) != value for asked, value in match.pairs):
            length, exchange = 0, {}
        exchange.update(match.pairs)
        length, last = length + 1, (match.at, match.place)
        longest = max(longest, length)
    return longest


def find_leaks(docs: DataFrame, benchmark: DataFrame, size: int = 5, share: float = 0.5, passage: int = 50, broadcast_limit: int = 4_000_000) -> DataFrame:
    """doc_id, item_id, coverage and altered for every benchmark item that a document holds.

    Both sides become templates of typed placeholders, and their windows of
    ``size`` tokens are joined by hash. Within one copy of an item, a value of
    the item must always stand for the same value of the document; windows that
    break the commonest such mapping don't count. A document may hold several copies with different values:
    each has its own mapping, and the fullest one is reported. An item is leaked if ``share`` of its
    windows remain, or an unbroken passage of ``passage`` words; ``altered`` tells that values were exchanged.

    The benchmark's window hashes are broadcast to filter the documents' windows
    early, unless there are more than ``broadcast_limit``; then all windows are joined.
    Reads doc_id, item_id and text only. Rows with a null id or without words leak nothing;
    repeated rows count once; an empty table on either side gives an empty one.
    """
    items = checkpointed(windows(benchmark.where("item_id IS NOT NULL"), "item_id", size))
    hashes = items.select("window").distinct()
    wanted = None
    if hashes.count() <= broadcast_limit:
        known = np.array([r.window for r in hashes.collect()], np.int64).view(np.uint64)
        wanted = docs.sparkSession.sparkContext.broadcast(np.sort(known))
    found = windows(docs.where("doc_id IS NOT NULL"), "doc_id", size, wanted)
    asked = items.select("item_id", "window", F.col("at").bitwiseAND(F.lit(2**32 - 1)).alias("place"), F.col("slots").alias("asked"))
    totals = items.groupBy("item_id").agg(F.count_distinct("window").alias("total"))
    matches = (found.join(asked, "window").groupBy("doc_id", "item_id")
               .agg(F.collect_list(F.struct("at", "place", "window", "asked", "slots")).alias("matches"))
               .join(totals, "item_id").where((F.size(F.array_distinct("matches.window")) >= share * F.col("total")) | (F.size("matches") > passage - size)))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        matches = [sorted(Match(m["at"], m["place"], m["window"], tuple(zip(m["asked"], m["slots"]))) for m in found) for found in batch.column("matches").to_pylist()]
        judged = [best_copy(found, total) for found, total in zip(matches, batch.column("total").to_pylist())]
        return pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "item_id": batch.column("item_id"), "total": batch.column("total"),
            "found": pa.array([n for n, _ in judged], pa.int64()), "altered": pa.array([altered for _, altered in judged], pa.bool_()),
            "run": pa.array([longest_run(found) for found in matches], pa.int64())})

    return (map_batches(matches.select("doc_id", "item_id", "total", "matches"), judge, "doc_id long, item_id long, total long, found long, altered boolean, run long")
            .withColumn("coverage", F.col("found") / F.col("total")).where((F.col("coverage") >= share) | (F.col("run") > passage - size))
            .select("doc_id", "item_id", "coverage", "altered"))


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark question, verbatim or with other numbers and names, and the question."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
