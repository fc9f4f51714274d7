"""Exact token totals and quantiles for every context limit, from a histogram of lengths."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfleet.llm.tokens import encoder
from windfleet.session import ship_package


def token_lengths(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with ``n_tokens``, the length of each whole encoded ``text``; 0 if it is null.

    ``tokenizer`` is the content of a tokenizer file (see ``tokens.WordEncoder``).
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("bigint")
    def length(texts: pa.Array) -> pa.Array:
        parts = [np.diff(first) for _, _, first in encoder(shared.value).encode(texts)]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *parts]))

    return docs.withColumn("n_tokens", length(F.col("text").cast("string")))


def context_limits(lengths: DataFrame, by: str) -> DataFrame:
    """For each value of ``by``, a row for each occurring length, taken as a context limit.

    ``n_docs`` have just that length and ``n_longer`` are cut by the limit. ``total_tokens``
    counts all documents in full, ``kept_tokens`` up to the limit, and ``quantile`` is the share
    of documents that fit whole. Limits between two rows keep the lower row's tokens and one
    more for each longer document and step. Rows with a null ``by`` form a group.
    """
    histogram = lengths.groupBy(by, "n_tokens").agg(F.count("*").alias("n_docs"))
    group = Window.partitionBy(by)
    longer = group.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    tokens = F.col("n_tokens") * F.col("n_docs")
    sums = histogram.select(
        by,
        F.col("n_tokens").alias("context_limit"),
        "n_docs",
        F.coalesce(F.sum("n_docs").over(longer), F.lit(0)).alias("n_longer"),
        F.sum(tokens).over(group).alias("total_tokens"),
        F.coalesce(F.sum(tokens).over(longer), F.lit(0)).alias("_longer_tokens"),
        F.sum("n_docs").over(group).alias("_all"),
    )
    kept = F.col("total_tokens") - F.col("_longer_tokens") + F.col("context_limit") * F.col("n_longer")
    return sums.withColumn("kept_tokens", kept).withColumn("quantile", 1 - F.col("n_longer") / F.col("_all")).drop("_longer_tokens", "_all")
