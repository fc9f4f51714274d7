"""Nearest neighbours by inner product, from balanced posting lists.

Vectors are divided by the largest norm and given one more component that lifts all of them to
the unit sphere. There, the largest inner product is the smallest distance.

1. A bounded sample is halved, again and again, into clusters of equal size. Their centroids
   form a graph that links near ones; it is small enough for every worker's memory, and
   walking it finds the centroids next to a vector.
2. Every vector joins the posting list of its nearest centroid, and those of others that are
   almost as near: vectors on a boundary are in several lists.
3. A query visits the lists whose centroids are not much farther than its nearest one. How
   much is read off the sample: as far as finds ``recall`` of the neighbours in it.
4. Lists and their queries meet in one group each, where all inner products are computed. A
   list that the sample shows to be long is dealt into parts, which all its queries visit.

Where many rows hold the same vector, only those with the smallest ids can be among the
nearest, so the others leave before the lists are made.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfleet.session import ship_package

RECALL = 0.97
MOST_LISTS, SAMPLE_PER_LIST, TRIED = 4096, 128, 256
COPIES, COPY_RATIO = 4, 1.03
LINKS, WIDTH = 24, 16
PART_ROWS = 100_000


def distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Squared distances of rows of ``points`` to the same row's ``centers``."""
    return np.maximum(((points[:, None, :] - centers) ** 2).sum(axis=2), 0)


@dataclass
class Centroids:
    """The centroids, each one's links to near ones, and how many parts its list has."""

    centers: np.ndarray
    links: np.ndarray
    parts: np.ndarray
    ratio: float = 1.0

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int) -> "Centroids":
        most, waiting, centers = max(1, -(-len(sample) // lists)), [sample], []
        while waiting:
            points = waiting.pop()
            if len(points) <= most:
                centers.append(points.mean(axis=0))
                continue
            half = len(points) // 2
            axis = points[0] - points[-1]
            for _ in range(8):  # the two means of equal halves, as in balanced k-means
                order = np.argsort(points @ axis, kind="stable")
                low, high = points[order[:half]], points[order[half:]]
                axis = high.mean(axis=0) - low.mean(axis=0)
            waiting += [low, high]
        centers = np.array(centers, dtype=np.float32)
        count = len(centers)
        links = np.empty((count, min(LINKS, count) + 1), dtype=np.int64)
        norms = (centers**2).sum(axis=1)
        for at in range(0, count, 1024):
            far = norms - 2 * centers[at : at + 1024] @ centers.T
            links[at : at + 1024, :-1] = np.argpartition(far, links.shape[1] - 2, axis=1)[:, : links.shape[1] - 1]
        after = (np.arange(count) + 1) % count  # a ring through all, so that each can be reached
        links[:, -1] = np.where((links[:, :-1] == after[:, None]).any(axis=1), np.arange(count), after)
        return cls(centers, links, np.ones(count, dtype=np.int64))

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` centroids next to each point, by distance, from a walk through the graph."""
        count, rows = len(self.centers), np.arange(len(points))[:, None]
        width = min(width, count)
        entries = np.unique(np.linspace(0, count - 1, max(width, int(count**0.5))).astype(np.int64))
        seen = np.zeros((len(points), count), dtype=bool)
        seen[:, entries] = True
        found = np.repeat(entries[None], len(points), axis=0)
        far = distances(points, self.centers[found])
        visited = np.zeros(found.shape, dtype=bool)
        while True:
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            found, far, visited = found[rows, order], far[rows, order], visited[rows, order]
            ahead = np.where(visited, np.inf, far)
            step = ahead.argmin(axis=1)[:, None]
            moving = np.isfinite(ahead[rows, step])
            if not moving.any():
                return found, np.sqrt(far)
            visited[rows, step] = True
            following = self.links[found[rows, step][:, 0]]
            fresh = moving & ~seen[rows, following]
            seen[rows, following] = True
            near = np.where(fresh, distances(points, self.centers[following]), np.inf)
            found, far = np.concatenate([found, following], axis=1), np.concatenate([far, near], axis=1)
            visited = np.concatenate([visited, ~fresh], axis=1)

    def lists(self, points: np.ndarray, ratio: float, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The lists whose centroids are at most ``ratio`` times as far as the nearest: (point, list)."""
        width = most or WIDTH
        rows, found = [], []
        for at in range(0, len(points), size := max(1, (1 << 22) // max(len(self.centers), 1024))):
            own = np.arange(at, min(at + size, len(points)))
            wide = width
            while len(own):
                which, far = self.nearest(points[own], wide)
                near = far <= ratio * far[:, :1] + 1e-6
                done = ~near[:, -1] | (wide >= (most or len(self.centers)))
                row, column = np.nonzero(near & done[:, None])
                rows.append(own[row])
                found.append(which[row, column])
                own, wide = own[~done], 2 * wide
        return np.concatenate(rows or [np.zeros(0, np.int64)]), np.concatenate(found or [np.zeros(0, np.int64)])

    def postings(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return self.lists(points, COPY_RATIO, COPIES)

    def tune(self, sample: np.ndarray, own_query: np.ndarray, queries: np.ndarray, k: int, recall: float, rows: int) -> None:
        """Choose the ratio that finds ``recall`` of the sample's neighbours, and the lists' parts.

        ``own_query`` marks each query's own rows in the sample, which are no neighbours.
        """
        row, own = self.postings(sample)
        self.parts = np.maximum(1, np.ceil(np.bincount(own, minlength=len(self.centers)) * (rows / len(sample)) / PART_ROWS)).astype(np.int64)
        k = int(np.clip(round(k * len(sample) / rows), 1, max(1, len(sample) - 1)))
        close = np.where(own_query, -np.inf, queries @ sample.T)
        best = np.argpartition(-close, k - 1, axis=1)[:, :k]
        held = np.full((len(sample), COPIES), -1)
        held[row, np.arange(len(row)) - np.searchsorted(row, row)] = own
        far = np.sqrt(np.maximum(1 + (self.centers**2).sum(axis=1) - 2 * queries @ self.centers.T, 0))
        at = held[best]
        reach = np.where(at >= 0, far[np.arange(len(queries))[:, None, None], at], np.inf).min(axis=2)
        self.ratio = float(np.quantile(reach / np.maximum(far.min(axis=1), 1e-6)[:, None], recall, method="higher"))


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _lifted(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Vectors divided by ``norm`` and lifted to the unit sphere."""
    scaled = vectors / norm
    rest = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
    return np.c_[scaled, rest].astype(np.float32)


def _aimed(vectors: np.ndarray) -> np.ndarray:
    """Queries: only their direction counts."""
    return np.c_[vectors / np.sqrt((vectors**2).sum(axis=1))[:, None], np.zeros(len(vectors))].astype(np.float32)


def inner_products(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Each row's inner product, summed in the order of components: equal vectors get equal ones."""
    total = np.zeros(len(one))
    for column in range(one.shape[1]):
        total += one[:, column] * two[:, column]
    return total


def best_of_list(queries: pa.Table, vectors: pa.Table, size: int, k: int) -> pa.Table:
    """The ``k`` nearest vectors of one list for each of its queries, none with the query's id."""
    targets, ids = _matrix(vectors.column("vector"), size), vectors.column("vec_id").to_numpy()
    points, asked = _matrix(queries.column("vector"), size), queries.column("vec_id").to_numpy()
    out = []
    for at in range(0, len(points), block := max(1, (1 << 23) // max(len(targets), 1))):
        close = points[at : at + block] @ targets.T
        close[asked[at : at + block, None] == ids] = -np.inf
        if len(ids) > k:
            # Products of a whole matrix may differ in the last bits, so take all that could be among the best.
            limit = -np.partition(-close, k - 1, axis=1)[:, k - 1]
            slack = 1e-12 * np.abs(limit) + 1e-13 * np.abs(points[at : at + block]).max(axis=1) * np.abs(targets).max() * size
            chosen = (close >= np.where(np.isfinite(limit), limit - slack, limit)[:, None]) & np.isfinite(close)
        else:
            chosen = np.isfinite(close)
        row, column = np.nonzero(chosen)
        score = inner_products(points[at + row], targets[column])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        first = np.arange(len(row)) - np.searchsorted(row, row) < k
        out.append((at + row[first], ids[column[first]], score[first]))
    row, found, score = (np.concatenate(c) for c in zip(*out, strict=True))
    return pa.table({"query": queries.column("query").to_numpy()[row], "query_id": asked[row], "vec_id": found, "score": score})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """``query_id, rank, vec_id, score``: for each row of ``queries``, its ``k`` nearest of ``vectors``.

    Both have ``vec_id`` and an array ``embedding``; other columns are ignored. The score is the
    inner product in double precision, nearest first, ties by the smaller id. Rows with the
    query's own id don't count. ``recall`` is the share of true neighbours aimed at; each row
    found has its exact score. Rows without an id, and vectors that are null, zero or hold null
    or infinite components or NaN, take no part, nor do those of another size than most have.
    Rows that repeat id and vector count once; an id with several vectors is several rows.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors, queries = _usable(vectors), _usable(queries)
    sizes = vectors.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("rows"), F.max("norm").alias("norm"))
    common = sizes.orderBy(F.desc("rows"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, rows, norm = common.size, common.rows, common.norm
    vectors, queries = (t.where(F.size("vector") == size).select("vec_id", "vector") for t in (vectors, queries))

    lists = int(np.clip(round(rows**0.5 / 4), 1, MOST_LISTS))
    ids, sample = _sampled(vectors, lists * SAMPLE_PER_LIST, rows, size)
    asked_ids, tried = _sampled(queries, TRIED, queries.count(), size)
    sample = _lifted(sample, norm)
    index = Centroids.fit(sample, lists) if len(sample) else Centroids.fit(np.zeros((1, size + 1), np.float32), 1)
    if len(sample) and len(tried):
        index.tune(sample, asked_ids[:, None] == ids, _aimed(tried), k, recall, rows)
    shared = spark.sparkContext.broadcast(index)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, own = shared.value.postings(_lifted(_matrix(batch.column("vector"), size), norm))
            part = batch.column("vec_id").to_numpy()[row] % shared.value.parts[own]
            yield _placed(batch, row, own, part)

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, own = shared.value.lists(_aimed(_matrix(batch.column("vector"), size)), shared.value.ratio)
            parts = shared.value.parts[own]
            part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            yield _placed(batch, np.repeat(row, parts), np.repeat(own, parts), part)

    # Of equal vectors, those with the smallest ids come first in every result; one may be the query itself.
    same = F.dense_rank().over(Window.partitionBy("vector").orderBy("vec_id"))
    distinct = vectors.withColumn("same", same).where(F.col("same") <= k + 1).dropDuplicates(["vector", "vec_id"])
    place = "list long, part long, vec_id long, vector array<double>"
    postings = distinct.select("vec_id", "vector").mapInArrow(posted, place).groupBy("list", "part")
    named = queries.withColumn("query", F.xxhash64("vec_id", "vector"))
    visits = named.mapInArrow(asked, f"{place}, query long").groupBy("list", "part")
    met = visits.cogroup(postings).applyInArrow(
        lambda q, v: best_of_list(q, v, size, k) if len(q) and len(v) else _NOTHING, "query long, query_id long, vec_id long, score double"
    )
    # A vector from several lists has one score, and so one rank.
    rank = F.dense_rank().over(Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id"))
    ranked = met.withColumn("rank", rank).where(F.col("rank") <= k).dropDuplicates(["query", "query_id", "rank"])
    return ranked.select("query_id", "rank", "vec_id", "score")


_NOTHING = pa.table({"query": pa.array([], pa.int64()), "query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})


def _placed(batch: pa.RecordBatch, row: np.ndarray, own: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
    rows = batch.take(pa.array(row))
    return pa.RecordBatch.from_arrays([pa.array(own), pa.array(part), *rows.columns], names=["list", "part", *rows.schema.names])


def _usable(rows: DataFrame) -> DataFrame:
    """``vec_id, vector, norm`` of the rows that can be compared."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    usable = rows.select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")).where("vec_id is not null and vector is not null")
    return usable.where(finite).withColumn("norm", norm).where("norm > 0 and norm < double('infinity')")


def _sampled(rows: DataFrame, wanted: int, count: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of about ``wanted`` rows, chosen by a hash; all, if there are no more."""
    if count > wanted:
        rows = rows.where(F.pmod(F.xxhash64("vec_id", "vector"), F.lit(1 << 30)) < int((1 << 30) * wanted / count))
    found = rows.toArrow()
    return found.column("vec_id").to_numpy(), _matrix(found.column("vector"), size)
