"""Near-duplicate documents: circulant MinHash, banding, and exact Jaccard on full shingle sets.

A document's set holds its distinct runs of five words (ASCII letters lowered). Two
documents are linked when their sets' intersection is at least ``percent`` of the union;
linked documents, directly or through others, form one component.

1. One pass over the texts makes a set's digest and its MinHash signature. The signature
   needs two permutations only: one scatters the shingles over a ring of 2**32 places, the
   other ranks the places, and coordinate k ranks them after a shift of k places.
2. Documents with equal sets act as one. Equal bands of coordinates put sets into buckets, and
   sets that share a bucket are candidates. A bucket's leader is its smallest set.
3. A set's full shingles are compared first with those of the sets that have the same smallest
   leader, in blocks of bounded size. Anchors, a few sets of the group that each of its blocks
   holds, connect the blocks. This links nearly all near copies at the cost of one copy of each set.
4. What is left are buckets whose sets are neither connected nor compared yet. In each, the
   sets outside its largest component are compared with all its sets, again in blocks. A block
   returns one row per set, never its pairs.

Bands have as many rows as keep the chance that two linked sets share no bucket below
``MISSED``: 8 at 85 %, 6 at 80 %.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.llm.tables import connected_components, stored
from windfleet.llm.words import chunks, runs, scramble, words
from windfleet.session import ship_package

SHINGLE_WORDS = 5
BANDS, MOST_ROWS, MISSED = 40, 8, 6e-6
BLOCK_SETS, BLOCK_SHINGLES = 1000, 2_000_000
ANCHORS = 8
COPIES_PER_TASK = 100_000
PRINT_SCHEMA = "doc_id long, n_shingles long, digest binary, bands array<long>"

_SCATTER = 0x9E3779B1  # odd: multiplying by it permutes the ring, and turns a shift by k into k * _SCATTER
_RANK = np.uint32(0x85EBCA77)


def band_rows(percent: int) -> int:
    """The rows of a band for sets that share at least ``percent`` of their shingles."""
    return max((r for r in range(1, MOST_ROWS + 1) if (1 - (percent / 100) ** r) ** BANDS <= MISSED), default=1)


def signatures(shingles: np.ndarray, first: np.ndarray, rows: int) -> np.ndarray:
    """MinHash coordinates, one column for each non-empty set ``first[i]:first[i + 1]``."""
    places = (shingles >> np.uint64(32)).astype(np.uint32) * np.uint32(_SCATTER)
    out = np.empty((BANDS * rows, len(first) - 1), dtype=np.uint32)
    for k in range(len(out)):
        rank = places + np.uint32(k * _SCATTER % 2**32)
        rank ^= rank >> np.uint32(15)
        rank *= _RANK
        out[k] = np.minimum.reduceat(rank, first[:-1])
    return out


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key per set and band."""
    keys = np.zeros((coordinates.shape[1], BANDS), dtype=np.uint64)
    keys += np.arange(1, BANDS + 1, dtype=np.uint64)
    rows = len(coordinates) // BANDS
    for row in range(rows):
        keys = scramble(keys ^ coordinates[row::rows].T.astype(np.uint64))
    return keys.view(np.int64)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """Each text's sorted distinct shingles, a run of texts at a time."""
    for rows, raw, bounds in chunks(texts):
        shingles, first = runs(words(raw, bounds), SHINGLE_WORDS)
        yield rows, [np.unique(shingles[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def _prints(batches: Iterator[pa.RecordBatch], band: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, sets in shingle_sets(batch.column("text")):
            sizes = np.array([len(s) for s in sets])
            full = np.flatnonzero(sizes)
            keys = np.zeros((0, BANDS), dtype=np.int64)
            if len(full):
                keys = band_keys(signatures(np.concatenate(sets), np.r_[0, np.cumsum(sizes[full])], band))
            offsets = np.r_[0, np.cumsum((sizes > 0) * BANDS)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").slice(rows.start, len(sets)).cast(pa.int64()),
                    pa.array(sizes, pa.int64()),
                    pa.array([blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys.ravel())),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, sets in shingle_sets(batch.column("text")):
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("node").slice(rows.start, len(sets)),
                    batch.column("leader").slice(rows.start, len(sets)),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([s.tobytes() for s in sets], pa.binary()),
                ],
                names=["node", "leader", "n", "shingles"],
            )


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the smallest position in its component, by exact Jaccard of all pairs."""
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    column = np.where(shared, np.cumsum(shared) - 1, -1)[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), dtype=np.int64)
    width = 4096
    for at in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [at, at + width])
        holds = np.zeros((len(sets), width), dtype=np.float32)
        holds[owner[a:b], column[a:b] - at] = 1
        common += (holds @ holds.T).astype(np.int64)
    link = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(link, True)
    label = np.arange(len(sets))
    while True:
        lower = np.where(link, label[None, :], len(sets)).min(axis=1)
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def _compare(blocks: DataFrame, keys: list[str], percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect what is connected inside each block of full sets."""

    def block(table: pa.Table) -> pa.Table:
        node = table.column("node").to_numpy()
        label = linked([np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")], percent)
        return pa.table({"a": node, "b": node[label]})

    return blocks.groupBy(*keys).applyInArrow(block, "a long, b long").where("a <> b")


def _blocks() -> Column:
    """How many blocks of bounded size the sets of a group fill."""
    return F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))


def _each(count: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))


def _links(sets: DataFrame, shared: DataFrame, percent: int) -> DataFrame:
    """Links whose components are those of all linked sets that share a bucket.

    ``sets(node, leader, n, shingles)`` has each set with its smallest leader, and
    ``shared(node, key)`` the buckets with more than one set.
    """
    anchors = F.array_distinct(F.array("leader", *(F.min_by("node", F.xxhash64("node", F.lit(i))) for i in range(ANCHORS))))
    groups = stored(sets.groupBy("leader").agg(_blocks().alias("parts"), anchors.alias("anchors")), "groups")
    part = F.pmod(F.xxhash64("node"), "parts").alias("part")
    dealt = sets.join(groups, "leader").select("leader", part, "node", "shingles")
    anchored = groups.where("parts > 1").select("leader", "parts", F.explode("anchors").alias("node"))
    anchored = anchored.join(sets.select("node", "shingles"), "node").select("leader", _each("parts").alias("part"), "node", "shingles")
    links = stored(_compare(dealt.union(anchored), ["leader", "part"], percent), "links")

    blocks = sets.select("node", "leader", "n").join(groups, "leader").groupBy("node").agg(F.min(F.struct("leader", part)).alias("block"), F.max("n").alias("n"))
    found = blocks.join(connected_components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stored(shared.join(found, "node"), "members")
    open_buckets = members.groupBy("key").agg(
        F.struct(F.count("*"), F.bit_xor(F.xxhash64("node")), F.bit_xor(F.xxhash64("node", F.lit(1)))).alias("same"),
        _blocks().alias("parts"),
        (F.min("component") < F.max("component")).alias("apart"),
        (F.min("block") < F.max("block")).alias("unseen"),
    )
    # Buckets of the same sets need one comparison.
    open_buckets = open_buckets.where("apart and unseen").groupBy("same").agg(F.min(F.struct("key", "parts")).alias("first"))
    left = stored(members.join(open_buckets.select("first.*"), "key").select("key", "parts", "node", "component", "n"), "left")
    if left.isEmpty():
        return links

    sizes = left.groupBy("key", "component").count()
    main = sizes.groupBy("key").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
    apart = left.join(main, "key").where("component <> main")
    others = apart.groupBy("key").agg(_blocks().alias("others"))
    other = F.pmod(F.xxhash64("node", F.lit(1)), "others")
    rows = left.join(others, "key").select("key", part, _each("others").alias("other"), "node")
    lone = apart.join(others, "key").select("key", _each("parts").alias("part"), other.alias("other"), "node")
    pairs = rows.union(lone).distinct().join(sets.select("node", "shingles"), "node")
    return links.union(_compare(pairs, ["key", "part", "other"], percent))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest id linked with the row, itself included, and ``kept``
    marks the row that has it. A null or wordless text has no shingles and is linked with
    nothing. A row without ``doc_id`` can't be named by others: it has no component and
    stays. Rows that repeat an id share its component. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = stored(docs.mapInArrow(partial(_prints, band=band_rows(percent)), PRINT_SCHEMA), "prints")
    named = prints.where("doc_id is not null and n_shingles > 0")
    parts = F.ceil(F.count("*") / COPIES_PER_TASK)
    nodes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("node"), parts.alias("parts")), "nodes")
    holders = named.join(nodes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = holders.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key")).distinct()
    buckets = members.groupBy("key").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    shared = stored(members.join(buckets.select("key", "leader"), "key"), "buckets")
    leaders = shared.groupBy("node").agg(F.min("leader").alias("leader"))

    texts = docs.join(leaders, docs["doc_id"] == leaders["node"]).select("node", "leader", "text")
    sets = stored(texts.mapInArrow(_full_sets, "node long, leader long, n long, shingles binary"), "sets")
    components = connected_components(_links(sets, shared.select("node", "key"), percent))
    found = nodes.join(components, "node", "left").select("digest", "parts", F.coalesce("component", "node").alias("found"))
    # The rows of a set with many copies are dealt to several tasks; there are few such sets, one in COPIES_PER_TASK rows at most.
    hot = F.broadcast(nodes.where("parts > 1").select("digest", "parts"))
    salt = F.pmod(F.xxhash64("doc_id"), F.coalesce("parts", F.lit(1)))
    rows = prints.join(hot, "digest", "left").select("doc_id", "n_shingles", "digest", salt.alias("salt"))
    result = rows.join(found.select("digest", "found", _each("parts").alias("salt")), ["digest", "salt"], "left")
    own = F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
    own = F.when(F.col("doc_id").isNotNull(), own)
    return result.select(
        "doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept")
    )
