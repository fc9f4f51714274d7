"""Ten-minute means of each turbine's sensors, kept current while messages stream in.

Each micro-batch adds its own sums and counts per turbine and window to a changelog, and
the means follow from their totals. So a message may arrive however late and still change
its window, without the stream keeping any window in memory. A batch that is processed
again replaces what it wrote before, and redelivered messages are left out by their ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windfleet.operators.events import decode_events
from windfleet.schema import EVENT_TIME, KEY, SENSORS
from windfleet.session import stream_settings
from windfleet.streaming.ingest import Deliveries
from windfleet.streaming.online import Changelog

WINDOW = [KEY, "window_start"]


def window_sums(readings: DataFrame, length: str = "10 minutes") -> DataFrame:
    """Per turbine and window of event time: readings, and each sensor's sum and number of values."""
    start = F.window(EVENT_TIME, length)["start"].alias("window_start")
    sums = [f(c).alias(f"{c}_{name}") for c in SENSORS for name, f in (("sum", F.sum), ("count", F.count))]
    return readings.groupBy(KEY, start).agg(F.count("*").alias("readings"), *sums)


class WindowTotals(Changelog):
    """A changelog whose changes add up."""

    def combined(self, log: DataFrame) -> DataFrame:
        added = [c for c in log.columns if c not in (*WINDOW, "batch_id", "written_at")]
        return log.groupBy(*WINDOW).agg(*[F.sum(c).alias(c) for c in added], F.max("written_at").alias("written_at"))


def start_window_means(
    wire_stream: DataFrame, root: str, checkpoint: str, length: str = "10 minutes", merge_every: int = 20, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the sums of all windows under ``root``; messages that can't be decoded are skipped."""
    totals = WindowTotals(wire_stream.sparkSession, f"{root}/sums", merge_every=merge_every)
    deliveries = Deliveries(f"{root}/ids")

    def add(batch: DataFrame, batch_id: int) -> None:
        new = deliveries.first(batch, batch_id).persist()
        try:
            totals.write_with_retries(window_sums(decode_events(new), length), batch_id)
            deliveries.record(new, batch_id)
        finally:
            new.unpersist()

    writer = wire_stream.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    with stream_settings(wire_stream.sparkSession):
        return writer.trigger(**(trigger or {"processingTime": "0.5 seconds"})).start()


def window_means(spark: SparkSession, root: str) -> DataFrame:
    """Turbine_ID, window_start, readings and the mean of each sensor's values, null where it has none."""
    totals = WindowTotals(spark, f"{root}/sums").current()
    if totals is None:
        return spark.createDataFrame([], f"{KEY} bigint, window_start timestamp_ntz, readings bigint, " + ", ".join(f"{c} double" for c in SENSORS))
    return totals.select(*WINDOW, "readings", *[F.try_divide(f"{c}_sum", f"{c}_count").alias(c) for c in SENSORS])
