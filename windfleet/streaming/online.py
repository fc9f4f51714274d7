"""Online feature state and live diagnoses maintained from the event stream.

A streaming aggregation keyed by turbine keeps, per sensor and derived feature, the
value of the latest reading (greatest event time, then event id) where it was present.
Its state is one row per turbine; ``max_by`` merges map-side before the shuffle, so a
hot turbine costs one state update per partition and batch.

Each micro-batch's changed rows are written to a changelog folder keyed by batch id
(an overwrite, so a replayed batch rewrites the same files). Every few batches they are merged
into a base version. The online view is the newest row per turbine in the base and the changes
since, so reading it costs the same however long the stream has run.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windfleet.functions.features import SERVING, add_features
from windfleet.operators.diagnosis import Scorer, decide_scores, stand_in_scorer
from windfleet.operators.events import decode_events
from windfleet.operators.latest import event_rank, present
from windfleet.schema import EVENT_TIME, FEATURES, KEY
from windfleet.session import complete_folders, path_exists, remove_folder, stream_settings


def latest_values(readings: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Per turbine: greatest event time and each value's latest present value (batch or stream)."""
    values = values or FEATURES
    rows = readings.where(F.col(KEY).isNotNull() & F.col(EVENT_TIME).isNotNull())
    return rows.groupBy(KEY).agg(
        F.max(EVENT_TIME).alias("event_timestamp"),
        *[F.max_by(F.col(c), F.when(present(c), event_rank())).alias(c) for c in values],
    )


def decoded_feature_stream(wire_stream: DataFrame) -> DataFrame:
    """Decoded messages with the five serving features.

    A redelivered message repeats its values and rank, so it can't change a latest value.
    """
    return add_features(decode_events(wire_stream), SERVING)


class Changelog:
    """A keyed table kept as change files of batches, merged every ``merge_every`` batches.

    A merged version counts once its write job has completed. Batches that are written again
    after a restart, though merged before, change nothing.
    """

    def __init__(self, spark: SparkSession, root: str, key: str = KEY, merge_every: int = 20):
        self.spark, self.root, self.key, self.merge_every = spark, root.rstrip("/"), key, merge_every
        self._written: dict[str, int] = {}

    def write(self, changes: DataFrame, batch_id: int) -> None:
        stamped = changes.withColumn("written_at", F.current_timestamp())
        stamped.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")
        self._written[f"{self.root}/batch_id={batch_id}"] = batch_id
        if batch_id - self._merged_up_to() >= self.merge_every:
            self.merge(batch_id)

    def _bases(self) -> list[str]:
        return complete_folders(self.spark, f"{self.root}/_merged")

    def _merged_up_to(self) -> int:
        bases = self._bases()
        return int(bases[-1].split("-")[1]) if bases else -1

    def merge(self, batch_id: int) -> None:
        """Write the current view as the base for batches after ``batch_id``.

        Then what this object wrote for the base before that goes: readers of the last base and
        its changes may still be at work.
        """
        last = self._merged_up_to()
        path = f"{self.root}/_merged/upto-{batch_id:012d}-{uuid.uuid4().hex[:12]}"
        self.current().write.parquet(path)
        self._written[path] = batch_id
        for old in [path for path, upto in self._written.items() if upto < last or "batch_id=" in path and upto <= last]:
            remove_folder(self.spark, old)
            del self._written[old]

    def write_with_retries(self, changes: DataFrame, batch_id: int, attempts: int = 4, wait_s: float = 0.5) -> None:
        """``write``, tried again after a failure with doubled waits; the last failure is raised."""
        changes = changes.persist()
        try:
            for attempt in range(1, attempts + 1):
                try:
                    return self.write(changes, batch_id)
                except Exception:
                    if attempt == attempts:
                        raise
                    time.sleep(wait_s * 2 ** (attempt - 1))
        finally:
            changes.unpersist()

    def current(self) -> DataFrame | None:
        log = self.log()
        return None if log is None else self.combined(log)

    def batches(self) -> list[int]:
        """The batches whose changes are kept in folders of their own."""
        return [int(name.removeprefix("batch_id=")) for name in complete_folders(self.spark, self.root)]

    def log(self) -> DataFrame | None:
        """The last merged version and all changes since, each row with its ``batch_id``."""
        if not path_exists(self.spark, self.root):
            return None
        merged, bases = self._merged_up_to(), self._bases()
        later = [f"{self.root}/batch_id={batch_id}" for batch_id in self.batches() if batch_id > merged]
        parts = []
        if later:
            log = self.spark.read.option("basePath", self.root).parquet(*later)
            parts.append(log.withColumn("batch_id", F.col("batch_id").cast("bigint")))
        if bases:
            parts.append(self.spark.read.parquet(f"{self.root}/_merged/{bases[-1]}").withColumn("batch_id", F.lit(merged).cast("bigint")))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def combined(self, log: DataFrame) -> DataFrame:
        """One row per key from all of its changes: the one of the newest batch."""
        cols = [c for c in log.columns if c not in (self.key, "batch_id")]
        best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col("batch_id"))
        return log.groupBy(self.key).agg(best.alias("_r")).select(self.key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def start_online_upsert(
    wire_stream: DataFrame, store_root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Keep one current feature row per turbine in the changelog at ``store_root``."""
    spark = wire_stream.sparkSession
    store = Changelog(spark, store_root)
    state = latest_values(decoded_feature_stream(wire_stream))
    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: store.write_with_retries(df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "0.5 seconds"}))
    )
    with stream_settings(spark):
        return writer.start()


def online_rows(spark: SparkSession, store_root: str) -> DataFrame:
    """Current online store: Turbine_ID, event_timestamp, 13 features, written_at."""
    cur = Changelog(spark, store_root).current()
    if cur is None:
        schema = f"{KEY} bigint, event_timestamp timestamp_ntz, " + ", ".join(f"{c} double" for c in FEATURES) + ", written_at timestamp"
        return spark.createDataFrame([], schema)
    return cur.select(KEY, "event_timestamp", *FEATURES, "written_at")


DIAGNOSIS_COLUMNS = ["error", "predicted_label", "status", "icon", "rule_id", "rule_text", "cumulated_risk_pct"]


def diagnose_latest(state: DataFrame, scorer: Scorer = stand_in_scorer) -> DataFrame:
    """Diagnose current per-turbine rows; rows without a rotor speed are not diagnosable."""
    found = state.where(F.col("Rotor_Speed_RPM").isNotNull())
    scored = scorer(found)
    d = decide_scores(scored)
    return scored.select(
        F.col(KEY).alias("turbine_id"), "event_timestamp", *[d[c].alias(c) for c in DIAGNOSIS_COLUMNS]
    )


def start_stream_diagnosis(
    wire_stream: DataFrame,
    out_root: str,
    checkpoint: str,
    scorer: Scorer = stand_in_scorer,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep each turbine's diagnosis current; state is the one latest-values row per turbine."""
    spark = wire_stream.sparkSession
    log = Changelog(spark, out_root, key="turbine_id")
    state = latest_values(decoded_feature_stream(wire_stream))
    live = diagnose_latest(state, scorer)
    writer = (
        live.writeStream.outputMode("update")
        .foreachBatch(lambda df, bid: log.write_with_retries(df, bid))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "0.5 seconds"}))
    )
    with stream_settings(spark):
        return writer.start()


def current_diagnoses(spark: SparkSession, out_root: str) -> DataFrame:
    cur = Changelog(spark, out_root, key="turbine_id").current()
    if cur is None:
        return spark.createDataFrame(
            [],
            "turbine_id bigint, event_timestamp timestamp_ntz, error string, predicted_label int, status string, "
            "icon string, rule_id int, rule_text string, cumulated_risk_pct double",
        )
    return cur.select("turbine_id", "event_timestamp", *DIAGNOSIS_COLUMNS)


__all__ = [
    "latest_values",
    "decoded_feature_stream",
    "Changelog",
    "start_online_upsert",
    "online_rows",
    "start_stream_diagnosis",
    "current_diagnoses",
]
