"""Corpus jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds ``documents.parquet`` and, for the jobs that learn quality, ``labels.parquet``.
The folder with the tokenizer files is named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windfleet.llm.collocations import collocations
from windfleet.llm.exact_duplicates import exact_duplicates as _exact
from windfleet.llm.language_id import fit_languages, identify_languages
from windfleet.llm.licenses import find_licenses
from windfleet.llm.near_duplicates import near_duplicates as _near
from windfleet.llm.nearest_vectors import nearest_vectors as _nearest
from windfleet.llm.packing import pack, token_pieces
from windfleet.llm.quality_model import fit_quality, score_quality
from windfleet.llm.quality_rules import quality_rules as _rules
from windfleet.llm.source_mix import mix_sources as _mix
from windfleet.llm.token_lengths import context_limits, token_lengths


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The content of the word-level tokenizer file, read where the job starts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _fold(folds: int) -> Column:
    """A document's fold, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the rules' verdict for every document, with a certified cutoff per language."""
    result = _rules(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return result.select(*first, "severity", "level")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's near-duplicate component, at 85 % of the shingles."""
    return _near(table(spark, data_dir, "documents"), percent=85)


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return find_licenses(table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's slot in a mix that lifts small sources."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return _mix(docs).drop("text")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, learned from two thirds of the labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs.where(_fold(3) != 1), table(spark, data_dir, "labels"))
    return score_quality(docs, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from two thirds of the documents."""
    docs = table(spark, data_dir, "documents")
    model = fit_languages(docs.where(_fold(3) != 1))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"), F.col("lang_accepted").alias("accepted"))


def token_context_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals of every source under every context limit."""
    docs = table(spark, data_dir, "documents").select("source", "text")
    return context_limits(token_lengths(docs, word_tokenizer()), "source")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's group of equal texts, and the one that stays."""
    return _exact(table(spark, data_dir, "documents"))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces, packed into sequences of up to 2048 tokens."""
    pieces = token_pieces(table(spark, data_dir, "documents"), word_tokenizer(), most=2048)
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), tokens=2048)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of all vectors for every 20th vector."""
    vectors = table(spark, data_dir, "embeddings")
    return _nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words belong together most."""
    return collocations(table(spark, data_dir, "documents"))
