"""Streaming ingestion of landed wire messages into the telemetry table.

One checkpointed query reads the landing folder in bounded micro-batches and hands each to
``IngestBatch``:

1. a batch already marked committed is skipped (a replay after a crash);
2. redelivered messages are dropped: repeats inside the batch, and messages that an earlier
   batch landed, whatever their distance in the stream. The ids landed so far lie in folders
   by offset range, so a batch reads only the ranges it touches;
3. the row count, rejects and ids are written under the batch's number, so a second attempt
   replaces them, and decoded messages are appended to the table in one commit;
4. the commit marker is written.

If an earlier attempt of the batch got as far as the append (a ``pending`` marker exists),
rows whose ``seq`` is already in the table are not appended again. So no row lands twice and
none is lost, whatever point the job stopped at.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windfleet.operators.events import decoded_rows, parse_wire, rejected_rows
from windfleet.session import list_files, path_exists, stream_settings, touch
from windfleet.sources.tables import TelemetryTable

OFFSETS_PER_RANGE = 1_000_000


class BatchLimitReached(RuntimeError):
    """Raised once the requested number of batches is committed, to stop the query."""


@dataclass
class Deliveries:
    """The ids of the messages taken in so far, in folders by offset range and batch."""

    path: str

    def first(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """One row per message of the batch that no earlier batch took in."""
        spark = batch.sparkSession
        new = batch.dropDuplicates(["event_id"])
        ranges = [r.offset_range for r in batch.select(_offset_range().alias("offset_range")).distinct().collect()]
        folders = [f"{self.path}/offset_range={r}" for r in ranges]
        folders = [f for f in folders if path_exists(spark, f)]
        if not folders:
            return new
        landed = spark.read.schema("event_id bigint, batch_id bigint").option("basePath", self.path).parquet(*folders)
        return new.join(landed.where(F.col("batch_id") != batch_id).select("event_id"), "event_id", "left_anti").select(batch.columns)

    def record(self, messages: DataFrame, batch_id: int) -> None:
        """Note the batch's messages as taken in; a second attempt replaces the first."""
        ids = messages.select("event_id", _offset_range().alias("offset_range"), F.lit(batch_id).alias("batch_id"))
        ids = ids.repartition("offset_range")  # one file for each range, which holds few ids
        ids.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("offset_range", "batch_id").parquet(self.path)


@dataclass
class IngestBatch:
    """The per-micro-batch work of ingestion (``foreachBatch`` callable)."""

    table: TelemetryTable
    rejects_path: str
    state_path: str
    strict: bool = False
    max_batches: int = 0
    _seen: int = 0

    def _marker(self, kind: str, batch_id: int) -> str:
        return f"{self.state_path}/{kind}/{batch_id:012d}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if path_exists(spark, self._marker("committed", batch_id)):
            return
        deliveries = Deliveries(f"{self.state_path}/ids")
        parsed = parse_wire(deliveries.first(batch, batch_id)).persist()
        try:
            good = decoded_rows(parsed, strict=self.strict)
            rows = good.count()
            metrics = spark.createDataFrame([(rows,)], "batch_rows bigint")
            metrics.write.mode("overwrite").parquet(f"{self.state_path}/metrics/batch_id={batch_id}")
            rejected_rows(parsed).write.mode("overwrite").parquet(f"{self.rejects_path}/batch_id={batch_id}")
            if path_exists(spark, self._marker("pending", batch_id)):
                good = self._without_landed(good)
            touch(spark, self._marker("pending", batch_id))
            self.table.append(good)
            deliveries.record(parsed, batch_id)
            touch(spark, self._marker("committed", batch_id))
        finally:
            parsed.unpersist()
        self._seen += 1
        if self.max_batches and self._seen >= self.max_batches:
            raise BatchLimitReached(f"stopped after batch {batch_id}")

    def _without_landed(self, good: DataFrame) -> DataFrame:
        bounds = good.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).first()
        if bounds.lo is None:
            return good
        landed = self.table.scan(view=None).where(F.col("seq").between(bounds.lo, bounds.hi)).select("seq")
        return good.join(landed, "seq", "left_anti").select(*good.columns)


def _offset_range():
    return F.floor(F.col("event_id") / OFFSETS_PER_RANGE)


def start_ingest(
    stream: DataFrame,
    table: TelemetryTable,
    rejects_path: str,
    state_path: str,
    checkpoint: str,
    strict: bool = False,
    max_batches: int = 0,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start the ingestion query (table created if missing)."""
    table.create()
    sink = IngestBatch(table, rejects_path, state_path, strict=strict, max_batches=max_batches)
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"processingTime": "0.5 seconds"}))
    with stream_settings(stream.sparkSession):
        return writer.start()


def run_until_done(query: StreamingQuery) -> bool:
    """Wait for a bounded query; True when it drained, False when it stopped at its batch limit."""
    try:
        query.awaitTermination()
    except Exception as exc:
        if "BatchLimitReached" in str(exc) or "stopped after batch" in str(exc):
            return False
        raise
    return True


def ingest_metrics(spark: SparkSession, state_path: str) -> DataFrame:
    """One row per committed ingest batch: batch_number (1, 2, ...), batch_rows, total_rows.

    The metrics table has one row per batch, so the running total is a window over it.
    """
    path = f"{state_path}/metrics"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "batch_number bigint, batch_rows bigint, total_rows bigint")
    done = [(int(p.rsplit("/", 1)[-1]),) for p, _ in list_files(spark, f"{state_path}/committed")]
    counted = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    committed = counted.join(spark.createDataFrame(done, "batch_id bigint"), "batch_id", "left_semi")
    order = Window.orderBy("batch_id")
    running = order.rowsBetween(Window.unboundedPreceding, 0)
    return committed.select(
        F.row_number().over(order).cast("bigint").alias("batch_number"),
        F.col("batch_rows"),
        F.sum("batch_rows").over(running).cast("bigint").alias("total_rows"),
    )


def rejects(spark: SparkSession, rejects_path: str) -> DataFrame:
    if not path_exists(spark, rejects_path):
        return spark.createDataFrame([], "event_id bigint, received_at timestamp, bad_fields array<string>, raw string")
    return spark.read.parquet(rejects_path).select("event_id", "received_at", "bad_fields", "raw")
