"""Prepare a corpus for training: from raw documents to packed sequences, in five stages.

Each stage takes (spark, docs, data_dir) and works on all that the stage before it kept. Its
result is written as Parquet and read again, so a stage never repeats the work of others.

A null text counts as empty everywhere. The language stage drops texts without a letter, and
so all empty ones. No stage relies on ``doc_id``: rows that repeat an id or have none are
documents like any other.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfleet.llm.exact_duplicates import exact_duplicates
from windfleet.llm.language_id import fit_languages, identify_languages
from windfleet.llm.near_duplicates import near_duplicates
from windfleet.llm.packing import pack_tokens
from windfleet.llm.queries import table, word_tokenizer
from windfleet.llm.source_mix import mix_sources
from windfleet.llm.tables import stored

BLOCK_CHARS = 100_000


def _kept(docs: DataFrame, judge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, told apart by their place in the files they come from."""
    place = F.monotonically_increasing_id()
    rows = docs.select(F.struct("*").alias("row"), place.alias("place"))
    kept = judge(docs.select(place.alias("doc_id"), "text")).where("kept").select(F.col("doc_id").alias("place"))
    return rows.join(kept, "place", "left_semi").select("row.*")


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no language known from the labelled documents."""
    return identify_languages(docs, fit_languages(docs)).where("lang_accepted").select(docs.columns)


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest as written, then the first."""
    return _kept(docs, exact_duplicates)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, which share 80 % of their runs of five words.

    Texts without words are copies of nothing, and all stay.
    """
    return _kept(docs, partial(near_duplicates, percent=80))


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give the documents their ``place`` in the mix, small sources lifted; a column of this name is replaced.

    Rows without a source share one.
    """
    docs = docs.drop("place")
    place = F.col("mix_slot") * BLOCK_CHARS + F.col("mix_place") % BLOCK_CHARS
    return mix_sources(docs, block_chars=BLOCK_CHARS).select(*docs.columns, place.alias("place")).orderBy("place")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put every document's tokens, ``ids``, in sequences of up to 2048, in the order of the mix.

    Of an empty text, that is the token which ends each document.
    """
    return pack_tokens(docs, word_tokenizer(), tokens=2048)


STAGES = [
    ("language", known_language),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
