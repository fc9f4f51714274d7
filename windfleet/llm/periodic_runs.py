"""Stretches of text that repeat themselves back to back, found by joining suffixes.

A run is a stretch of consecutive words in which words ``period`` apart are identical, which
no neighbouring word extends, and whose period is the smallest it has. Each text is searched
on its own, in three steps:

1. Only texts in which some window of words occurs twice can hold a run; hashes of the
   windows find them, and all others are done.
2. Their suffixes are sorted by doubling, and neighbours compared for their common prefix.
3. Suffixes are joined into classes by decreasing common prefix, as in Kruskal's algorithm:
   a union-find whose classes keep their positions in order. Two positions that become
   neighbours in a class, at a distance within the common prefix, are one period apart in a
   run, and the run ends where the common prefix does.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfleet.llm.words import Words, chunks, runs, scramble, words
from windfleet.session import ship_package

LEAST_WORDS, LEAST_POWER = 24, 3
RUN = "struct<start: long, length: long, period: long>"


def suffixes(codes: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions in suffix order, and how many words each suffix shares with the next.

    ``end`` holds where each position's text ends; different texts have no code in common.
    """
    here = np.arange(len(codes))
    ranks, span = [np.unique(codes, return_inverse=True)[1].astype(np.int32)], 1
    while True:
        last = ranks[-1].astype(np.int64)
        follows = np.zeros(len(codes), dtype=np.int64)
        inside = np.flatnonzero(here + span < end)
        follows[inside] = last[inside + span] + 1
        different, rank = np.unique(last * (len(codes) + 1) + follows, return_inverse=True)
        ranks.append(rank.astype(np.int32))
        span *= 2
        if len(different) == len(codes):
            break
    order = np.empty(len(codes), dtype=np.int64)
    order[ranks[-1]] = here
    one, two = order[:-1], order[1:]
    common = np.zeros(len(one), dtype=np.int64)
    for level in reversed(range(len(ranks))):
        at = np.flatnonzero((one + common < end[one]) & (two + common < end[two]))
        same = ranks[level][one[at] + common[at]] == ranks[level][two[at] + common[at]]
        common[at[same]] += 1 << level
    return order, common


def joined_runs(codes: np.ndarray, end: np.ndarray, least: int, power: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run of ``least`` words and ``power`` periods or more."""
    order, common = suffixes(codes, end)
    edges = np.flatnonzero(common >= shared_words(least, power))
    edges = edges[np.argsort(-common[edges], kind="stable")]
    parent: dict[int, int] = {}
    places: dict[int, list[int]] = {}
    found = []

    def root(node: int) -> int:
        while (up := parent.get(node, node)) != node:
            parent[node] = node = parent.get(up, up)
        return node

    def neighbours(first: int, second: int, prefix: int) -> None:
        period = second - first
        if period * (power - 1) <= prefix and period + prefix >= least:
            if first == 0 or codes[first - 1] != codes[second - 1]:
                found.append((first, period + prefix, period))

    for edge, prefix in zip(edges.tolist(), common[edges].tolist(), strict=True):
        one, two = root(edge), root(edge + 1)
        large = places.pop(one, None) or [int(order[one])]
        small = places.pop(two, None) or [int(order[two])]
        if len(large) < len(small):
            one, two, large, small = two, one, small, large
        before = None
        for k, place in enumerate(small):
            at = bisect(large, place)
            if at and large[at - 1] != before:
                neighbours(large[at - 1], place, prefix)
            if at < len(large) and (k + 1 == len(small) or small[k + 1] > large[at]):
                neighbours(place, large[at], prefix)
            large.insert(at, place)
            before = place
        parent[two] = one
        places[one] = large
    return found


def shared_words(least: int, power: int) -> int:
    """The fewest words that a run's first period and its second have in common, to its end."""
    return -(-least * (power - 1) // power)


def _suspects(w: Words, least: int, power: int) -> np.ndarray:
    """The texts in which a window of words, as long as a run needs, occurs twice."""
    window, first = runs(w, shared_words(least, power))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    key = scramble(window + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(key)
    return np.unique(text[order[1:][key[order[1:]] == key[order[:-1]]]])


def _runs_of(texts: list[list[bytes]], least: int, power: int) -> list[list[tuple[int, int, int]]]:
    """Each text's runs, by start and period."""
    sizes = np.array([len(t) for t in texts])
    first = np.r_[0, np.cumsum(sizes)]
    text = np.repeat(np.arange(len(texts)), sizes)
    word = pa.array([w for t in texts for w in t], pa.large_binary()).dictionary_encode().indices.to_numpy()
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in sorted(joined_runs(text * (int(word.max()) + 1) + word, first[text + 1], least, power)):
        found[text[start]].append((int(start - first[text[start]]), length, period))
    return found


def _without_repeats(text: list[bytes], found: list[tuple[int, int, int]]) -> bytes:
    keep = np.ones(len(text), dtype=bool)
    for start, length, period in found:
        keep[start + period : start + length] = False
    return b" ".join([text[i] for i in np.flatnonzero(keep).tolist()])


def periodic_runs(docs: DataFrame, least: int = LEAST_WORDS, power: int = LEAST_POWER) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for every row of ``docs(doc_id, text)``.

    ``runs`` holds ``start, length, period`` in words, by start and period, of every run of at
    least ``least`` words and ``power`` periods (two or more). ``collapsed`` is the text without
    what a run repeats: of each run its first period stays, and words are joined by one space.
    A null or wordless text has no runs, and an empty ``collapsed``. Repeated rows, and rows
    without ``doc_id``, count like any other. Other columns are ignored.
    """
    if power < 2:
        raise ValueError("a run holds two periods at least")
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in chunks(batch.column("text")):
                w = words(raw, bounds, lower=False)
                data = raw.tobytes()
                split = [data[a:b].split() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
                found: list[list[tuple[int, int, int]]] = [[] for _ in split]
                suspects = _suspects(w, least, power).tolist()
                if suspects:
                    for i, own in zip(suspects, _runs_of([split[i] for i in suspects], least, power), strict=True):
                        found[i] = own
                flat = np.array([run for own in found for run in own], dtype=np.int64).reshape(-1, 3)
                each = pa.StructArray.from_arrays([pa.array(c) for c in flat.T], names=["start", "length", "period"])
                offsets = pa.array(np.r_[0, np.cumsum([len(own) for own in found])], pa.int32())
                kept = [_without_repeats(t, own) if own else b" ".join(t) for t, own in zip(split, found, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(rows.start, len(split)),
                        pa.array([len(t) for t in split], pa.int64()),
                        pa.ListArray.from_arrays(offsets, each),
                        pa.array(kept, pa.binary()).cast(pa.string()),
                    ],
                    names=["doc_id", "n_words", "runs", "collapsed"],
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, n_words long, runs array<{RUN}>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per row of ``periodic_runs``: its number of runs, the run that repeats most often
    (of equals, the first, then the shortest period), and digests of all runs and of the
    collapsed text. Texts without runs have nulls for that run."""
    often = F.array_sort(
        "runs",
        lambda a, b: F.when(a["length"] * b["period"] != b["length"] * a["period"], F.signum(b["length"] * a["period"] - a["length"] * b["period"]))
        .when(a["start"] != b["start"], F.signum(a["start"] - b["start"]))
        .otherwise(F.signum(a["period"] - b["period"]))
        .cast("int"),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    most = found.withColumn("most", F.get(often, F.lit(0)))
    return most.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"most.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
