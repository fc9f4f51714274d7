"""Streams equal their batch counterparts, for any batching and across restarts."""

import os
import tempfile

import numpy as np
import pytest
from windfleet.operators.events import decode_events, decode_rejects
from windfleet.plans import runs


@pytest.fixture(scope="module")
def wire(spark, odd_dir):
    return spark.read.parquet(os.path.join(odd_dir, "wire_events.parquet"))


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_a_long_backlog_is_taken_in_few_batches(spark, odd_dir, wire, monkeypatch):
    monkeypatch.setattr(runs, "STREAM_BATCH", (100, 10**6))
    monkeypatch.setattr(runs, "STREAM_FILE_ROWS", 100)
    got = runs.stream_ingest_metrics(spark, odd_dir).orderBy("batch_number").collect()
    assert 3 <= len(got) <= 6
    assert got[-1].total_rows == decode_events(wire).select("seq").distinct().count()


@pytest.fixture
def many_partitions(spark):
    """A session whose shuffles have far more partitions than it has cores."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, "40")
    yield max(8, spark.sparkContext.defaultParallelism)
    left = spark.conf.get(name)
    spark.conf.set(name, before)
    assert left == "40"


def test_part_filled_files_add_no_batch(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(runs, "STREAM_BATCH", (100, 10**6))
    monkeypatch.setattr(runs, "STREAM_FILE_ROWS", 10)
    landed = runs._landed_wire(spark, odd_dir)
    files = len([f for f in os.listdir(landed.path) if f.endswith(".parquet")])
    assert -(-files // (landed.batch_size // landed.rows_per_file)) == runs.STREAM_BATCHES
