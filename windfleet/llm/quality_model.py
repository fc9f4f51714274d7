"""Document quality by a generalised additive model with pairwise interactions.

Measures of a text fall into bins. The model is a lookup table per measure, and one per
chosen pair of measures; a score is the sum of one entry from each, turned into a
probability. Training goes round the measures, again and again, each time fitting a tree of
at most four leaves to what the others leave unexplained, and adding a little of it to the
measure's table. Pairs follow in the same way, those first that explain most.

It is fitted on the driver from the measures, not the texts, of a bounded labelled sample.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfleet.llm.samples import per_label_sample
from windfleet.llm.words import chunks, words
from windfleet.session import ship_package

MEASURES = (
    "log_words", "bytes_per_word", "distinct_words", "repeated_lines", "words_per_line",
    "capitals", "digits", "stops", "exclamations", "bars", "other_symbols", "beyond_ascii", "longest_word",
)


class QualityModel(NamedTuple):
    edges: list[np.ndarray]  # a measure's bin borders
    base: float
    tables: list[np.ndarray]  # a value per bin of each measure
    pairs: list[tuple[int, int, np.ndarray]]  # two measures and a value per pair of their bins


def _byte_class(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


_CLASSES = [
    _byte_class(bytes(range(65, 91))),
    _byte_class(b"0123456789"),
    _byte_class(b".,;:?'\"()-"),
    _byte_class(b"!"),
    _byte_class(b"|"),
    _byte_class(b"#*$%&<>@^_~=+\\/[]{}`"),
    _byte_class(bytes(range(128, 256))),
]


def measure(texts: pa.Array) -> np.ndarray:
    """A row per text and a column per measure, over whole texts; an empty or null text gives zeros."""
    out = np.zeros((len(texts), len(MEASURES)))
    for rows, raw, bounds in chunks(texts):
        w = words(raw, bounds)
        count, size = np.diff(w.first), np.diff(bounds)
        per_word, per_byte = 1 / np.maximum(count, 1), 1 / np.maximum(size, 1)
        part = out[rows]
        for k, members in enumerate(_CLASSES):
            total = np.r_[0, np.cumsum(members[raw])]
            part[:, 5 + k] = (total[bounds[1:]] - total[bounds[:-1]]) * per_byte
        breaks = np.r_[0, np.cumsum(raw == 10)]
        lines = breaks[bounds[1:]] - breaks[bounds[:-1]] + 1
        part[:, 0] = np.log1p(count)
        part[:, 4] = np.log1p(count / lines) * (count > 0)
        length = w.end - w.begin
        for i, (a, b) in enumerate(zip(w.first[:-1], w.first[1:], strict=True)):
            if a == b:
                continue
            part[i, 1] = length[a:b].sum() * per_word[i]
            part[i, 2] = len(np.unique(w.hashes[a:b])) * per_word[i]
            # A line is known by the number of line breaks before its words and their summed hashes.
            starts = np.flatnonzero(np.r_[True, np.diff(breaks[w.begin[a:b]]) > 0])
            sums = np.add.reduceat(w.hashes[a:b], starts)
            part[i, 3] = 1 - len(np.unique(sums)) / len(sums)
            part[i, 12] = np.log1p(length[a:b].max())
    return out


def _leaves(gradient: np.ndarray, weight: np.ndarray, splits: int) -> np.ndarray:
    """A step function over ordered bins: the Newton step in each leaf of a greedily grown tree."""
    sums, weights = np.r_[0, np.cumsum(gradient)], np.r_[0, np.cumsum(weight)]
    gain = lambda a, b: (sums[b] - sums[a]) ** 2 / (weights[b] - weights[a] + 1.0)
    cuts = [0, len(gradient)]
    for _ in range(splits):
        best = (1e-9, None)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a > 1:
                at = np.arange(a + 1, b)
                gains = gain(a, at) + gain(at, b) - gain(a, b)
                best = max(best, (float(gains.max()), int(at[gains.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        cuts = sorted([*cuts, best[1]])
    out = np.empty(len(gradient))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        out[a:b] = (sums[b] - sums[a]) / (weights[b] - weights[a] + 1.0)
    return out


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid of bins into four quadrants: its gain, and the Newton step in each."""

    def sums(x: np.ndarray) -> np.ndarray:
        upto = np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0)))
        top, left, whole = upto[:, -1:], upto[-1:, :], upto[-1, -1]
        return np.array([[upto, top - upto], [left - upto, whole - top - left + upto]])

    g, w = sums(gradient), sums(weight)
    gain = (g**2 / (w + 1.0)).sum((0, 1))
    row, column = np.unravel_index(int(gain.argmax()), gain.shape)
    steps = g[:, :, row, column] / (w[:, :, row, column] + 1.0)
    low = np.arange(gradient.shape[0]) >= row
    right = np.arange(gradient.shape[1]) >= column
    return float(gain[row, column]), steps[low.astype(int)[:, None], right.astype(int)[None, :]]


def train(x: np.ndarray, good: np.ndarray, rounds: int = 200, rate: float = 0.1, pairs: int = 6, bins: int = 32) -> QualityModel:
    """Fit to measures ``x`` and labels ``good`` (0 or 1)."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if len(x) else [np.zeros(0)] * len(MEASURES)
    sizes = [len(e) + 1 for e in edges]
    tables = [np.zeros(n) for n in sizes]
    share = (good.sum() + 1) / (len(good) + 2)
    base = float(np.log(share / (1 - share)))
    if good.min(initial=1) == good.max(initial=0):
        return QualityModel(edges, base, tables, [])
    at = np.stack([np.searchsorted(e, column, side="right") for e, column in zip(edges, x.T, strict=True)])
    total = np.full(len(x), base)

    def rest() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-total))
        return good - chance, chance * (1 - chance)

    for _ in range(rounds):
        for k, table in enumerate(tables):
            gradient, weight = (np.bincount(at[k], v, sizes[k]) for v in rest())
            step = rate * _leaves(gradient, weight, 3)
            table += step
            total += step[at[k]]

    grid = lambda a, b, v: np.bincount(at[a] * sizes[b] + at[b], v, sizes[a] * sizes[b]).reshape(sizes[a], sizes[b])
    left = rest()
    ranked = sorted(combinations(range(len(sizes)), 2), key=lambda ab: -_quadrants(*(grid(*ab, v) for v in left))[0])
    chosen = [(a, b, np.zeros((sizes[a], sizes[b]))) for a, b in ranked[:pairs]]
    for _ in range(rounds // 4):
        for a, b, table in chosen:
            step = rate * _quadrants(*(grid(a, b, v) for v in rest()))[1]
            table += step
            total += step[at[a], at[b]]
    return QualityModel(edges, base, tables, chosen)


def probability(x: np.ndarray, model: QualityModel) -> np.ndarray:
    """The probability of label 1 for each row of measures: a sum of table entries."""
    at = [np.searchsorted(e, column, side="right") for e, column in zip(model.edges, x.T, strict=True)]
    total = np.full(len(x), model.base)
    for bins, table in zip(at, model.tables, strict=True):
        total += table[bins]
    for a, b, table in model.pairs:
        total += table[at[a], at[b]]
    return 1 / (1 + np.exp(-total))


def fit_quality(docs: DataFrame, labels: DataFrame, each: int = 5000) -> QualityModel:
    """Fit to the texts of ``docs(doc_id, text)`` that ``labels(doc_id, quality)`` marks 1 or 0.

    Takes up to about ``each`` texts of either label. Null and other labels are ignored; an
    id labelled twice counts by its worst label. Without labels of both kinds, all texts
    score alike.
    """
    ship_package(docs.sparkSession)
    measures = F.arrow_udf(_measures, "array<double>")
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("_good"))
    # The sample is drawn from ids alone, so the other texts are never shuffled.
    chosen = per_label_sample(docs.select("doc_id").join(known, "doc_id"), "_good", each).distinct()
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = rows.select("doc_id", "_good", measures(F.col("text").cast("string")).alias("x")).toPandas().sort_values("doc_id")
    x = np.array(sample["x"].tolist(), dtype=float).reshape(-1, len(MEASURES))
    return train(x, sample["_good"].to_numpy(dtype=float))


def _measures(texts: pa.Array) -> pa.Array:
    x = measure(texts)
    offsets = pa.array(np.arange(len(x) + 1) * len(MEASURES), pa.int32())
    return pa.ListArray.from_arrays(offsets, pa.array(x.ravel()))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``quality_score``: the probability that the whole ``text`` would be labelled 1.

    Null texts count as empty. A column of this name is replaced; all others pass through.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(probability(measure(texts), QualityModel(*shared.value)))

    return docs.withColumn("quality_score", score(F.col("text").cast("string")))
