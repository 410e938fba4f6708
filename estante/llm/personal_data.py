"""Personal data in texts: fixed patterns, and further spans that several weak labelers agree on."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estante.llm.tasks import map_batches, texts
from estante.sources.storage import checkpointed

#: ``number`` spans (local phone and identity numbers) are found by the labelers alone; the others by their patterns.
KINDS = ("email", "ip", "card", "phone", "number")
_local = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_domain = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ip = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_card = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_phone = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_number = re.compile(r"(?<![\w.+-])\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,5}){2,3}(?![\w-])")

#: Gazetteers: common top-level domains, country calling codes (first digits), and first digits of card issuers.
TOP_LEVEL = frozenset("com org net edu gov info biz io eu de fr es it uk us ca au nl ch at be pl pt br mx jp in".split())
CALLING = ("1", "7", "20", "27", "30", "31", "32", "33", "34", "36", "39", "40", "41", "43", "44", "45", "46", "47", "48", "49", "5", "6", "8", "9")
ISSUERS = ("34", "36", "37", "38", "4", "5", "6")
#: Words before a span that tell what it is.
CONTEXT = {
    "email": re.compile(r"(?i)mail|contact|write|address|correo|contacto|adresse|kontakt"),
    "ip": re.compile(r"(?i)\bip\b|address|server|host|login|from"),
    "card": re.compile(r"(?i)card|visa|credit|account|pay|tarjeta|carte|karte"),
    "phone": re.compile(r"(?i)phone|tel|call|mobile|fax|llame|appel|anruf"),
    "number": re.compile(r"(?i)phone|tel|call|mobile|fax|ssn|social|passport|\bid\b|insurance"),
}


def luhn(digits: str) -> bool:
    """The check digit rule of card numbers: from the right, every second digit doubled, digits summed."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses, found from each @ outwards, so long words cost nothing."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _local:
            start -= 1
        if start < at and (match := _domain.match(text, at + 1)):
            yield start, match.end()
            done = match.end()
        at = text.find("@", max(at + 1, done))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """start, kind (its place in KINDS) and end of the spans that the fixed patterns give, in order."""
    spans = [(s, 0, e) for s, e in emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _ip.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for match in _card.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((match.start(), 2, match.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _phone.finditer(text) if 9 <= sum(map(str.isdecimal, m[0])) <= 15]
    return sorted(spans)


def further_candidates(text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Grouped numbers that touch no span found so far."""
    found, k = [], 0
    for match in _number.finditer(text):
        while k < len(taken) and taken[k][2] <= match.start():
            k += 1
        if k == len(taken) or taken[k][0] >= match.end():
            found.append((match.start(), 4, match.end()))
    return found


def votes(text: str, start: int, kind: int, end: int) -> int:
    """Three labelers' votes on a span as bits: strict format (1), gazetteer (2), context (4)."""
    value, name = text[start:end], KINDS[kind]
    digits = re.sub("[^0-9]", "", value)
    if name == "email":
        last = value.rpartition(".")[2].lower()
        strict, listed = last.isalpha() and ".." not in value, last in TOP_LEVEL
    elif name == "ip":
        parts = value.split(".")
        strict, listed = all(p == str(int(p)) for p in parts), parts[0] not in ("0", "127", "255")
    elif name == "card":
        strict, listed = len(digits) in (15, 16), digits.startswith(ISSUERS)
    elif name == "phone":
        strict, listed = 10 <= len(digits) <= 13, digits.startswith(CALLING)
    else:
        strict, listed = 9 <= len(digits) <= 12, digits.startswith("0") or value.startswith("(")
    return strict + 2 * listed + 4 * bool(CONTEXT[name].search(text, max(0, start - 30), start))


def fit_classifier(counts: dict[tuple[int, int], int], rounds: int = 100) -> dict[tuple[int, int], float]:
    """The probability that a span is personal data, by kind and votes.

    ``counts`` has the number of spans for each kind and votes (40 at most).
    Expectation-maximisation estimates how often each labeler votes on true and on
    false spans of a kind; its soft labels then train a logistic classifier over
    kinds and votes, which shares what it learns between kinds.
    """
    if not counts:
        return {}
    keys = sorted(counts)
    n = np.array([counts[k] for k in keys], float)
    kind = np.array([k for k, _ in keys])
    vote = np.array([[v >> b & 1 for b in range(3)] for _, v in keys], float)
    truth = 0.05 + 0.9 * vote.mean(axis=1)
    for _ in range(rounds):
        following = truth.copy()
        for k in set(kind):
            own = kind == k
            true, false = n[own] * truth[own], n[own] * (1 - truth[own])
            hit = (true @ vote[own] + 2) / (true.sum() + 3)  # the priors lean to labelers that are right
            slip = (false @ vote[own] + 1) / (false.sum() + 3)
            likely = lambda rate: np.prod(np.where(vote[own] == 1, rate, 1 - rate), axis=1)
            a, b = likely(hit) * (true.sum() + 1), likely(slip) * (false.sum() + 1)
            following[own] = a / (a + b)
        truth = following
    inputs = np.hstack([vote, np.eye(len(KINDS))[kind]])
    weights = np.zeros(inputs.shape[1])
    for _ in range(30):  # Newton steps on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (n * (truth - p)) - weights
        weights += np.linalg.solve((inputs.T * (n * p * (1 - p))) @ inputs + np.eye(len(weights)), slope)
    return dict(zip(keys, (1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))).tolist()))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id and spans (kind, start, end, probability; code points, end exclusive) of every row of ``docs``.

    Spans of the fixed patterns always stay. Other grouped numbers are added if the
    classifier, trained on the labelers' votes over all rows, gives them ``least`` or more.

    Reads doc_id and text only. Null and empty texts have no spans; null and repeated doc_ids are
    kept row by row; an empty table gives an empty one.
    """
    def label(batch: pa.RecordBatch) -> pa.RecordBatch:
        out = []
        for text in texts(batch):
            base = base_spans(text)
            every = sorted(base + further_candidates(text, base))
            out.append([{"start": s, "kind": k, "end": e, "votes": votes(text, s, k, e)} for s, k, e in every])
        kind = pa.list_(pa.struct([(c, pa.int32()) for c in ("start", "kind", "end", "votes")]))
        return pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "found": pa.array(out, kind)})

    found = checkpointed(map_batches(docs.select(F.col("doc_id").cast("long"), "text"), label,
                                     "doc_id long, found array<struct<start:int,kind:int,end:int,votes:int>>"))
    counts = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().collect()  # 40 rows at most
    classifier = fit_classifier({(r.kind, r.votes): r["count"] for r in counts})
    table = F.array(*(F.lit(classifier.get((k, v), 0.0)) for k in range(len(KINDS)) for v in range(8)))
    names = F.array(*map(F.lit, KINDS))

    def describe(s: Column) -> Column:
        return F.struct(names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"),
                        table[s["kind"] * 8 + s["votes"]].alias("probability"))

    return found.select("doc_id", F.filter(F.transform("found", describe), lambda s: (s["kind"] != "number") | (s["probability"] >= least)).alias("spans"))


def scan_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and positions."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    places = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(places(F.filter("spans", lambda s: s["kind"] != "number")), 256).alias("base_sha256"),
                        places("spans").alias("spans"), count("number"))
