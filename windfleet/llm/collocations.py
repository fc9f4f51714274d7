"""Phrases whose words belong together, by Toivonen's sampling method for frequent patterns.

A phrase is a run of words within a piece of text that no punctuation or line end interrupts,
and it is frequent in a language from ``least`` occurrences. Every part of a frequent phrase is
frequent too, which saves counting most phrases:

1. A sample of the documents proposes the phrases that are likely to be frequent.
2. A pass over all texts counts the proposed phrases and their negative border, the phrases
   that were not proposed though all their parts were. This counts every single word.
3. Where phrases of the border turn out to be frequent, the sample has failed, and longer
   phrases that hold them still have to be counted. The last pass takes every phrase whose
   parts are frequent or not yet counted, so that nothing frequent is left out afterwards. It
   also attaches the words and settles all counts by them, as the passes before use hashes.

Proposed and frequent phrases reach the workers as a Bloom filter of bounded size. A wrong yes
only means that a phrase is counted in vain, so neither filter nor sample affects the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfleet.llm.tables import stored
from windfleet.llm.words import chunks, scramble, words
from windfleet.session import ship_package

LEAST, LONGEST, FIRST, COVERED_PERCENT = 30, 4, 2000, 80
SAMPLED, LEAST_SAMPLED = 1 / 16, 2
MOST_FILTER_WORDS = 22  # as a power of two: 32 MB
SCORE_ONE = 2_000_000
CHUNK_BYTES, BUFFERED = 1 << 20, 3_000_000
SALTS = 64

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[list(b".,;:!?")] = 10
_POSITIONS = np.random.default_rng(7).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class KeyFilter:
    """A Bloom filter in which all bits of a key lie in one 64-bit word."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    def holds(self, keys: np.ndarray) -> np.ndarray:
        mask = np.uint64(1) << (keys & np.uint64(63))
        for shift in (6, 12, 18):
            mask |= np.uint64(1) << (keys >> np.uint64(shift) & np.uint64(63))
        return self.bits[keys >> np.uint64(24) & np.uint64(len(self.bits) - 1)] & mask == mask

    @classmethod
    def of(cls, keys: DataFrame, count: int | None = None) -> "KeyFilter":
        """The filter of a column ``key``; it has a word for four keys, up to its bounded size."""
        size = int(np.clip((keys.count() if count is None else count) // 4, 1 << 10, 1 << MOST_FILTER_WORDS))
        bits = np.zeros(1 << (size - 1).bit_length(), dtype=np.uint64)
        mask = F.lit(0).cast("long")
        for shift in (0, 6, 12, 18):
            at = F.shiftrightunsigned("key", shift).bitwiseAND(F.lit(63)).cast("int")
            mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
        word = F.shiftrightunsigned("key", 24).bitwiseAND(F.lit(len(bits) - 1))
        filled = keys.groupBy(word.alias("word")).agg(F.bit_or(mask).alias("bits")).toArrow()
        bits[filled.column("word").to_numpy()] = filled.column("bits").to_numpy().view(np.uint64)
        return cls(bits)


class Phrases:
    """All phrases of a run of texts: ``keys[k]`` has a hash for the phrase of k + 1 words that
    begins at each word, and ``whole[k]`` says whether it lies in one piece."""

    def __init__(self, raw: np.ndarray, bounds: np.ndarray, langs: np.ndarray, longest: int):
        self.raw = _PLAIN[raw]
        self.words = words(self.raw, bounds, lower=False)
        self.text = np.repeat(np.arange(len(bounds) - 1), np.diff(self.words.first))
        ends = np.zeros(len(raw) + 1, dtype=np.int64)
        np.cumsum((self.raw >= 10) & (self.raw <= 13), out=ends[1:])
        piece = ends[self.words.begin] + self.text
        self.keys, self.whole = [], []
        mixed = langs[self.text]
        for k in range(longest):
            size = max(len(piece) - k, 0)
            mixed = mixed[:size] + self.words.hashes[k:] * _POSITIONS[k]
            self.keys.append(scramble(mixed))
            self.whole.append(piece[:size] == piece[k:])

    def counted(self, proposed: KeyFilter) -> list[np.ndarray]:
        """Where phrases are proposed or of the negative border, for each number of words."""
        out = [self.whole[0]]
        for k in range(1, len(self.keys)):
            part = proposed.holds(self.keys[k - 1]) & self.whole[k - 1]
            out.append(part[:-1] & part[1:] & self.whole[k] if len(part) else part)
        return out

    def possible(self, proposed: KeyFilter, frequent: KeyFilter) -> list[np.ndarray]:
        """Where phrases are frequent, or not yet counted and without infrequent parts."""
        counted = self.counted(proposed)
        out = [frequent.holds(self.keys[0])]
        for k in range(1, len(self.keys)):
            part = out[-1]
            parts = part[:-1] & part[1:] & self.whole[k] if len(part) else part
            out.append(parts & (~counted[k] | frequent.holds(self.keys[k])))
        return out

    @cached_property
    def each(self) -> pa.Array:
        """The words themselves."""
        data = self.raw[(self.raw != 32) & ((self.raw < 9) | (self.raw > 13))]
        offsets = np.r_[0, np.cumsum(self.words.end - self.words.begin)].astype(np.int64)
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def spelled(self, k: int, at: np.ndarray) -> pa.Array:
        """The phrases of k + 1 words that begin at the given words, joined by single spaces."""
        parts = [self.each.take(pa.array(at + j)) for j in range(k + 1)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())) if k else parts[0]


def _texts(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[pa.RecordBatch, Phrases]]:
    for batch in batches:
        langs = batch.column("code").to_numpy().view(np.uint64)
        for rows, raw, bounds in chunks(batch.column("text"), CHUNK_BYTES):
            yield batch.slice(rows.start, len(bounds) - 1), Phrases(raw, bounds, langs[rows], longest)


def _key_counts(docs: DataFrame, longest: int, proposed: KeyFilter | None) -> DataFrame:
    """``key, n``: how often phrases occur; with ``proposed``, only those and their border."""
    shared = docs.sparkSession.sparkContext.broadcast(proposed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for _, phrases in _texts(batches, longest):
            chosen = phrases.whole if shared.value is None else phrases.counted(shared.value)
            new = [keys[at] for keys, at in zip(phrases.keys, chosen, strict=True)]
            held, size = held + new, size + sum(map(len, new))
            if size > BUFFERED:
                yield from combined(held)
                held, size = [], 0
        yield from combined(held)

    def combined(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        if held:
            keys, n = np.unique(np.concatenate(held), return_counts=True)
            table = pa.table({"key": keys.view(np.int64), "n": n})
            yield from table.to_batches(max_chunksize=100_000)

    return docs.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _phrase_counts(docs: DataFrame, longest: int, proposed: KeyFilter, frequent: KeyFilter) -> DataFrame:
    """``lang, phrase, n`` of all phrases that can be frequent, and each language's number of
    words, as that of the empty phrase."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, frequent))

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, phrases in _texts(batches, longest):
            langs = rows.column("lang")
            held.append(pa.table({"lang": langs, "phrase": pa.repeat(b"", len(langs)).cast(pa.large_binary()), "n": np.diff(phrases.words.first)}))
            for k, chosen in enumerate(phrases.possible(*shared.value)):
                at = np.flatnonzero(chosen)
                _, one, n = np.unique(phrases.keys[k][at], return_index=True, return_counts=True)
                lang = langs.take(pa.array(phrases.text[at[one]]))
                held.append(pa.table({"lang": lang, "phrase": phrases.spelled(k, at[one]), "n": n}))
            size += sum(len(t) for t in held[-longest:])
            if size > BUFFERED // 4:
                yield from combined(held)
                held, size = [], 0
        yield from combined(held)

    def combined(held: list[pa.Table]) -> Iterator[pa.RecordBatch]:
        if held:
            sums = pa.concat_tables(held).group_by(["lang", "phrase"]).aggregate([("n", "sum")])
            phrase = sums.column("phrase").cast(pa.large_string()).cast(pa.string())
            table = pa.table({"lang": sums.column("lang"), "phrase": phrase, "n": sums.column("n_sum")})
            yield from table.to_batches(max_chunksize=100_000)

    return docs.mapInArrow(spell, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """``lang, phrase, n``: every phrase of up to ``longest`` words that a language of
    ``docs(text, lang)`` holds ``least`` times or more, and its number of words as that of the
    empty phrase. A null language counts as ``und``, and a null text as empty."""
    ship_package(docs.sparkSession)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    docs = docs.select(lang.alias("lang"), F.col("text").cast("string").alias("text"), F.xxhash64(lang).alias("code"))
    sample = _key_counts(docs.sample(SAMPLED, seed=1), longest - 1, None)
    proposed = KeyFilter.of(stored(sample.where(F.col("n") >= LEAST_SAMPLED).select("key"), "proposed"))
    counts = _key_counts(docs, longest, proposed)
    frequent = KeyFilter.of(stored(counts.where(F.col("n") >= least).select("key"), "frequent"))
    found = _phrase_counts(docs, longest, proposed, frequent)
    return stored(found.where((F.col("n") >= least) | (F.col("phrase") == "")), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, first: int = FIRST) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``first`` phrases by score.

    ``docs`` has ``text`` and ``lang``; other columns are ignored. ``a`` is how often the phrase
    of 2 to ``longest`` words occurs, ``n`` how many words the language has. Cut in two at its
    weakest point, its parts occur ``l`` and ``r`` times, and the score is the share of these
    that are together, ``2 a / (l + r)``, in millionths. A phrase that mostly (80 %) occurs
    inside one longer frequent phrase is left out. Ties go to the more frequent phrase, then
    by its bytes. Repeated rows all count; a table without frequent phrases gives no rows.
    """
    every = frequent_phrases(docs, least, longest)
    phrases = every.where("phrase <> ''").withColumn("words", F.split("phrase", " "))
    size = F.size("words")
    long = phrases.where(size > 1).select("lang", "phrase", "words", F.col("n").alias("a"))

    def part(begin, count):
        return F.array_join(F.slice("words", begin, count), " ")

    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("head"), part(F.col("k") + 1, size - F.col("k")).alias("tail")
    )
    heads = every.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l"))
    tails = every.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r"))
    score = F.expr(f"cast(a as decimal(30, 0)) * {SCORE_ONE} div (cast(l as decimal(30, 0)) + r)")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(weakest)

    inner = long.where(size > 2).withColumn("count", F.explode(F.sequence(F.lit(2), size - 1)))
    inner = inner.withColumn("begin", F.explode(F.sequence(F.lit(1), size - F.col("count") + 1)))
    holders = inner.groupBy("lang", part(F.col("begin"), F.col("count")).alias("phrase")).agg(F.max("a").alias("longer"))
    covered = F.expr(f"cast(longer as decimal(30, 0)) * 100 >= cast(a as decimal(30, 0)) * {COVERED_PERCENT}")
    own = scored.join(holders, ["lang", "phrase"], "left").where(~F.coalesce(covered, F.lit(False)))

    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*order)
    best = own.withColumn("rank", F.row_number().over(salted)).where(F.col("rank") <= first)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    sizes = every.where("phrase = ''").select("lang", "n")
    return ranked.where(F.col("rank") <= first).join(sizes, "lang").select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )
