"""Pack documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum of squared
piece lengths). A piece needs some of each. A sequence is filled by taking, of the pieces
that fit in every respect, the one that leaves the smallest residual: the weighted norm of
what remains of the capacities. Then the next sequence is opened.

What a piece needs depends on its length alone, so the choice is among lengths, not pieces:
a few thousand at most, whatever the number of pieces. Pieces are dealt into groups large
enough for the last, partly filled sequence of each not to matter: at random, or where
documents have a ``place``, by neighbourhood, so that sequences follow the documents' order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windfleet.llm.tables import stored
from windfleet.llm.tokens import encoder
from windfleet.session import ship_package

GROUP_PIECES = 50_000
WEIGHTS = (1.0, 0.001, 0.001)  # tokens first; the others decide between equals


def token_pieces(docs: DataFrame, tokenizer: str, most: int = 2048, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids``: the tokens of every whole text of ``docs(doc_id, text)``.

    ``tokenizer`` is the content of a tokenizer file (see ``tokens.WordEncoder``). A text's
    ids end with ``end_id``; those of a null or empty text are only that. Longer ones are cut
    into pieces of ``most`` tokens. ``ids`` holds unsigned 32-bit little-endian integers. A
    column ``place`` of ``docs`` passes through.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    own = ["doc_id", *(c for c in docs.columns if c == "place")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            for rows, ids, first in encode(batch.column("text")):
                ended = np.insert(ids, first[1:], end_id).astype("<u4")
                begins = first + np.arange(len(first))
                size = np.diff(begins)
                pieces = -(-size // most)
                owner = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * most
                length = np.minimum(size[owner] - start, most)
                offsets = np.r_[0, np.cumsum(length)] * 4
                data = pa.Array.from_buffers(
                    pa.binary(), len(owner), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(ended)]
                )
                docs_of = [batch.column(c).take(pa.array(owner + rows.start)) for c in own]
                columns = [*docs_of, pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), data]
                yield pa.RecordBatch.from_arrays(columns, names=[*own, "piece", "start", "length", "ids"])

    texts = docs.select(*(F.col(c).cast("long").alias(c) for c in own), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(cut, "".join(f"{c} long, " for c in own) + "piece int, start long, length long, ids binary")


def pack_tokens(docs: DataFrame, tokenizer: str, tokens: int = 2048) -> DataFrame:
    """The pieces of ``docs(doc_id, text)`` with their ``ids`` and their places in packed sequences.

    Only the pieces' lengths are packed; the tokens join their places afterwards.
    """
    pieces = token_pieces(docs, tokenizer, most=tokens).withColumn("piece_key", F.monotonically_increasing_id())
    pieces = stored(pieces, "tokens")
    places = pack(pieces.drop("ids"), tokens=tokens)
    return places.join(pieces.select("piece_key", "ids"), "piece_key").drop("piece_key")


def best_fit(lengths: np.ndarray, capacity: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence, from 0, and the tokens before it there."""
    needs, which = np.unique(lengths, return_inverse=True)
    needs = np.stack([needs, np.ones_like(needs), needs**2], axis=1).astype(np.float64)
    if len(needs) and (needs > capacity).any():
        raise ValueError("a piece is larger than a sequence")
    waiting = np.split(np.argsort(which, kind="stable"), np.cumsum(np.bincount(which, minlength=len(needs)))[:-1])
    left = np.array([len(w) for w in waiting])
    scale = np.sqrt(WEIGHTS) / np.array(capacity, dtype=np.float64)
    scaled, limits = needs * scale, np.array(capacity, dtype=np.float64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    number, placed, rest = 0, 0, limits.copy()
    while placed < len(lengths):
        fits = np.flatnonzero((left > 0) & (needs <= rest).all(axis=1))
        if not len(fits):
            number, rest = number + 1, limits.copy()
            continue
        pick = fits[((rest * scale - scaled[fits]) ** 2).sum(axis=1).argmin()]
        left[pick] -= 1
        piece = waiting[pick][left[pick]]
        sequence[piece], offset[piece] = number, limits[0] - rest[0]
        rest -= needs[pick]
        placed += 1
    return sequence, offset


def pack(pieces: DataFrame, tokens: int = 2048, documents: int | None = None, attention: int | None = None) -> DataFrame:
    """``pieces(doc_id, piece, length, ...)`` with the ``sequence_id`` and ``offset`` of each.

    Without a limit on documents or attention cost, tokens alone bound a sequence. Every
    piece is placed, and a sequence has no gaps. All columns pass through; those of the two
    names are replaced. With a column ``place``, sequences are filled from neighbours and
    numbered in its order.
    """
    ship_package(pieces.sparkSession)
    capacity = (tokens, documents or tokens, attention or tokens**2)
    pieces = stored(pieces.drop("sequence_id", "offset"), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))
    ordered = "place" in pieces.columns

    def place(group: pa.Table) -> pa.Table:
        keys = [group.column(c).to_numpy(zero_copy_only=False) for c in ("piece", "doc_id", "length")]
        if ordered:
            keys.insert(2, -group.column("place").to_numpy())  # of equal lengths, the last is taken first
        group = group.take(pa.array(np.lexsort(keys)))
        sequence, offset = best_fit(group.column("length").to_numpy(), capacity)
        if ordered:
            middle = np.bincount(sequence, group.column("place").to_numpy()) / np.bincount(sequence)
            sequence = np.argsort(np.argsort(middle, kind="stable"))[sequence]
        sequence += group.column("_group")[0].as_py() << 40
        return group.drop_columns("_group").append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in pieces.schema)
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups))
    if ordered:
        pieces = pieces.withColumn("place", F.coalesce("place", F.lit(0)))
        ends = pieces.agg(F.coalesce(F.min("place"), F.lit(0)).alias("first"), F.coalesce(F.max("place"), F.lit(0)).alias("last")).first()
        group = F.floor((F.col("place") - ends["first"]) / F.lit((ends["last"] - ends["first"] + 1) / groups))
    dealt = pieces.withColumn("_group", group.cast("long"))
    return dealt.groupBy("_group").applyInArrow(place, f"{fields}, sequence_id long, offset long")
