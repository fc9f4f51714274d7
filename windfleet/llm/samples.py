"""Bounded samples of labelled rows, for models that are fitted on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label_sample(rows: DataFrame, label: str, each: int) -> DataFrame:
    """About ``each`` rows of every value of ``label``, chosen by a hash of ``doc_id``; null labels are left out.

    Takes all rows of a label that has no more than ``each``, and at most 1.5 times as many of others.
    """
    rows = rows.where(F.col(label).isNotNull())
    sizes = rows.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_size"))
    chance = (F.xxhash64("doc_id", F.lit("sample")) / F.lit(2.0**64)) + 0.5
    near = rows.join(F.broadcast(sizes.where("_size > 0")), rows[label] == F.col("_label"))
    return near.where(chance * F.col("_size") < each).drop("_label", "_size")
