"""Exact duplicates, whatever the size of a group of copies.

Texts are equal when they are identical after deleting white space (space, tab, line feed,
vertical tab, form feed, carriage return). Copies are combined in three stages, each of
which compares the full content, with a hash of it as a cheap first comparison:

1. locally, by the tasks that read the rows;
2. in salted groups: one text's copies are spread over up to ``salts`` tasks;
3. globally, from one row per text and salt.

So no task gets more than one row per text from each task before it. Rows then learn their
group's winner through the SHA-256 of their content; only groups of copies take part.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.llm.tables import stored

SPACES = " \t\n\x0b\x0c\r"
ID_RANGE, LAST_ID = Decimal(2**64), Decimal(2**63 - 1)


def without_spaces(text: Column) -> Column:
    return reduce(lambda rest, space: F.replace(rest, F.lit(space), F.lit("")), SPACES, text)


def exact_duplicates(docs: DataFrame, salts: int = 64) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs(doc_id, text)``.

    Of equal texts, the row with the most characters in its original text stays, then the
    one with the smallest ``doc_id``. A null text counts as empty, and empty texts are equal.
    A row without ``doc_id`` counts in its group, but never wins over one with an id; where
    no row has an id, ``keep_id`` is null and all rows stay. Rows that repeat the winner's
    id are all marked as kept. Other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    digests = stored(rows.select("doc_id", F.sha2(without_spaces(F.col("text")), 256).alias("text_sha256")), "digests")

    # Longest text first, then smallest id, in one number: groups of it combine by hashing.
    rank = F.length("text") * F.lit(ID_RANGE) + (F.lit(LAST_ID) - F.col("doc_id"))
    contents = rows.select(rank.cast("decimal(38,0)").alias("rank"), without_spaces(F.col("text")).alias("content"))
    salted = (
        contents.groupBy(F.xxhash64("content").alias("hash"), "content", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"))
        .agg(F.max("rank").alias("rank"), F.count("*").alias("size"))
    )
    groups = salted.groupBy("hash", "content").agg(F.max("rank").alias("rank"), F.sum("size").alias("group_size"))
    copies = groups.where("group_size > 1").select(
        # Never null; saying so spares a null check, and with it a digest, for each row read.
        F.coalesce(F.sha2("content", 256), F.lit("")).alias("text_sha256"),
        (F.lit(LAST_ID) - F.col("rank") % F.lit(ID_RANGE)).cast("long").alias("winner"),
        "group_size",
    )
    result = digests.join(copies, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("winner"))
    return result.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(keep == F.col("doc_id"), keep.isNull()).alias("kept"),
        "text_sha256",
    )
