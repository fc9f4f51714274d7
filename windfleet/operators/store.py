"""Feature store: offline history, online (latest) state, lookups and expiry.

The offline store is a Parquet history of feature rows keyed by (Turbine_ID, event
time, created time). The online state is each turbine's newest row, derived with one
partially-aggregated ``max_by`` rather than a sort. Lookups are equi-joins; Spark's
adaptive execution broadcasts the online side when its measured size is small and
splits hot request keys when it is not.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from windfleet.functions.features import SERVING, add_features
from windfleet.operators.ordering import rank_within_key
from windfleet.schema import (
    CREATED_TIME,
    EVENT_TIME,
    FEATURE_HISTORY_COLUMNS,
    FEATURE_HISTORY_SCHEMA,
    FEATURES,
    KEY,
    SENSORS,
    require_columns,
)

ROWS_PER_TASK = 1_000_000
TIMELINE_START = datetime(2024, 1, 1)


@dataclass(frozen=True)
class FeatureView:
    """A named, typed set of features bound to an entity key and its time columns."""

    name: str = "turbine_features"
    entity: str = "turbine_id"
    join_key: str = KEY
    timestamp_field: str = EVENT_TIME
    created_timestamp_column: str = CREATED_TIME
    ttl: timedelta = timedelta(days=730)
    online: bool = True
    features: tuple[str, ...] = field(default_factory=lambda: tuple(FEATURES))

    def schema(self) -> T.StructType:
        return T.StructType(
            [
                T.StructField(self.join_key, T.LongType()),
                T.StructField(self.timestamp_field, T.TimestampType()),
                T.StructField(self.created_timestamp_column, T.TimestampType()),
                *[T.StructField(f, T.DoubleType()) for f in self.features],
            ]
        )

    def check(self, df: DataFrame) -> None:
        """Raise naming every column of the view that ``df`` lacks or types differently."""
        have = {f.name: f.dataType for f in df.schema.fields}
        problems = []
        for f in self.schema().fields:
            if f.name not in have:
                problems.append(f"{f.name} (missing)")
            elif have[f.name] != f.dataType:
                problems.append(f"{f.name} ({have[f.name].simpleString()}, expected {f.dataType.simpleString()})")
        if problems:
            raise ValueError(f"feature view {self.name}: " + ", ".join(problems))

    def resolve(self, refs: list[str]) -> list[str]:
        """Feature names for ``view:feature`` references (exact, case-sensitive)."""
        out = []
        for ref in refs:
            view, sep, feat = ref.partition(":")
            if not sep or view != self.name:
                raise KeyError(f"unknown feature view in reference {ref!r}")
            if feat not in self.features:
                raise KeyError(f"unknown feature {feat!r} in view {self.name}")
            out.append(feat)
        return out

    def describe(self, spark) -> DataFrame:
        rows = [(i + 1, f"{self.name}:{f}", f, "double") for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, "position int, feature_ref string, feature string, data_type string")


TURBINE_FEATURES = FeatureView()


def assign_timestamps(
    readings: DataFrame,
    run_time: datetime,
    start: datetime = TIMELINE_START,
    order: str = "row_seq",
    step_hours: int = 1,
) -> DataFrame:
    """Each turbine's readings, ranked by ``order``, get an hourly timeline from ``start``.

    ``start`` and ``run_time`` are UTC wall-clock values; the result columns are UTC
    TIMESTAMPs. ``created_timestamp`` is one value for the whole run.
    """
    ranked = rank_within_key(readings, KEY, order, out="_rank")
    ts = F.timestamp_add("HOUR", (F.col("_rank") - 1) * F.lit(step_hours), _utc(start))
    return ranked.withColumn(EVENT_TIME, ts).withColumn(CREATED_TIME, _utc(run_time)).drop("_rank")


def _utc(wall: datetime) -> Column:
    """A UTC wall-clock value as a TIMESTAMP, independent of the session time zone."""
    return F.make_timestamp(
        F.lit(wall.year), F.lit(wall.month), F.lit(wall.day), F.lit(wall.hour), F.lit(wall.minute),
        F.lit(wall.second + wall.microsecond / 1e6).cast("decimal(16,6)"), F.lit("UTC"),
    )


def offline_features(readings: DataFrame, run_time: datetime, start: datetime = TIMELINE_START) -> DataFrame:
    """Feature-history rows: serving features, per-turbine hourly times, 16 typed columns."""
    require_columns(readings.columns, ["row_seq", KEY] + SENSORS, "labelled readings")
    with_feats = add_features(readings.select("row_seq", KEY, *SENSORS), SERVING)
    timed = assign_timestamps(with_feats, run_time, start)
    return timed.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in FEATURE_HISTORY_SCHEMA.fields])


def write_offline_store(history: DataFrame, path: str) -> None:
    """Replace the history folder with ``history`` (one overwrite job; partial files never published)."""
    history.select(*FEATURE_HISTORY_COLUMNS).write.mode("overwrite").parquet(path)


def read_offline_store(spark, path: str) -> DataFrame:
    return spark.read.schema(FEATURE_HISTORY_SCHEMA).parquet(path)


def latest_feature_rows(history: DataFrame) -> DataFrame:
    """Each turbine's whole row with the greatest (timestamp, created_timestamp)."""
    cols = [c for c in history.columns if c != KEY]
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(F.col(EVENT_TIME), F.col(CREATED_TIME)))
    return (
        history.where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(best.alias("_r"))
        .select(KEY, *[F.col(f"_r.{c}").alias(c) for c in cols])
    )


def meet(requests: DataFrame, online: DataFrame, how: str, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """``requests`` joined with the ``online`` row of their turbine, whose key is named ``_k``.

    A turbine that is asked for more than ``rows_per_task`` times is dealt into parts, and its
    online row is copied to each, so no task gets all of its requests.
    """
    asked = requests.where(F.col(KEY).isNotNull()).groupBy(F.col(KEY).alias("_hot")).count().where(F.col("count") > rows_per_task)
    # There is at most one such turbine for each ``rows_per_task`` requests.
    hot = F.broadcast(asked.select("_hot", F.ceil(F.col("count") / rows_per_task).cast("int").alias("_parts")))
    last = F.coalesce("_parts", F.lit(1)) - 1
    copies = online.join(hot, F.col("_k") == F.col("_hot"), "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), last))).drop("_hot", "_parts")
    dealt = requests.join(hot, F.col(KEY) == F.col("_hot"), "left")
    dealt = dealt.withColumn("_part", F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64("request_id"), "_parts")))
    return dealt.join(copies, (F.col(KEY) == F.col("_k")) & (F.col("_part") == F.col("_copy")), how)


def features_by_reference(requests: DataFrame, online: DataFrame, refs: list[str]) -> DataFrame:
    """Each request with just the features that ``refs`` name, in their order (see ``online_lookup``)."""
    return online_lookup(requests, online, refs).drop("feature_timestamp")


def online_lookup(requests: DataFrame, online: DataFrame, features: list[str] | None = None) -> DataFrame:
    """Each request with its turbine's online features; unknown or null keys give nulls.

    ``features`` are references such as ``turbine_features:Wind_Speed_mps``; by default all
    features of the view are returned.
    """
    features = TURBINE_FEATURES.resolve(features) if features else FEATURES
    right = online.select(F.col(KEY).alias("_k"), F.col(EVENT_TIME).alias("feature_timestamp"), *features)
    return meet(requests.select("request_id", KEY), right, "left").select("request_id", KEY, "feature_timestamp", *features)


def missing_entities(requests: DataFrame, online: DataFrame, probe: str = "Rotor_Speed_RPM") -> DataFrame:
    """Requests whose turbine has no usable online row: null key, unknown, or null ``probe``."""
    usable = online.where(F.col(probe).isNotNull()).select(F.col(KEY).alias("_k"))
    return meet(requests.select("request_id", KEY), usable, "left_anti").select("request_id", KEY)


def online_expiry(online: DataFrame, as_of: datetime, ttl: timedelta = timedelta(days=30)) -> DataFrame:
    """Online rows still alive at ``as_of`` (UTC): written less than ``ttl`` before it."""
    cutoff = _utc(as_of - ttl)
    return online.where(F.col(CREATED_TIME) > cutoff)


def materialize_rows(history: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Each turbine's newest row with ``start <= timestamp <= end`` (UTC, inclusive)."""
    window = history.where((F.col(EVENT_TIME) >= _utc(start)) & (F.col(EVENT_TIME) <= _utc(end)))
    return latest_feature_rows(window).select(*history.columns)


def store_profile(history: DataFrame) -> DataFrame:
    """Time span, distinct turbine count and sorted ids, and row count of a history.

    One global aggregate: each partition pre-reduces to its own id set before the merge.
    """
    ids = F.sort_array(F.collect_set(KEY))
    return history.agg(
        F.min(EVENT_TIME).alias("first_timestamp"),
        F.max(EVENT_TIME).alias("last_timestamp"),
        ids.alias("turbine_ids"),
        F.count(F.lit(1)).alias("row_count"),
    ).select(
        "first_timestamp",
        "last_timestamp",
        F.size("turbine_ids").cast("bigint").alias("turbines"),
        "turbine_ids",
        "row_count",
    )


# Reference SQL (DuckDB, tables as views by name; session time zone UTC).
_F13 = ", ".join(FEATURES)
ONLINE_STATE_SQL = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY Turbine_ID ORDER BY "timestamp" DESC, created_timestamp DESC) AS rn
  FROM feature_history WHERE Turbine_ID IS NOT NULL) WHERE rn = 1
"""

ONLINE_LOOKUP_SQL = f"""
SELECT r.request_id, r.Turbine_ID, o."timestamp" AS feature_timestamp, {", ".join("o." + f for f in FEATURES)}
FROM entity_requests r LEFT JOIN ({ONLINE_STATE_SQL}) o ON r.Turbine_ID = o.Turbine_ID
"""

MISSING_ENTITIES_SQL = f"""
SELECT r.request_id, r.Turbine_ID FROM entity_requests r
WHERE NOT EXISTS (SELECT 1 FROM ({ONLINE_STATE_SQL}) o
                  WHERE o.Turbine_ID = r.Turbine_ID AND o.Rotor_Speed_RPM IS NOT NULL)
"""

ONLINE_EXPIRY_SQL = f"""
SELECT Turbine_ID, "timestamp", created_timestamp, {_F13} FROM ({ONLINE_STATE_SQL})
WHERE created_timestamp > TIMESTAMPTZ '2024-05-22 12:00:00+00' - INTERVAL 30 DAY
"""

MATERIALIZE_SQL = f"""
SELECT Turbine_ID, "timestamp", created_timestamp, {_F13} FROM (
  SELECT *, row_number() OVER (PARTITION BY Turbine_ID ORDER BY "timestamp" DESC, created_timestamp DESC) AS rn
  FROM feature_history
  WHERE "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-03-01 00:00:00+00')
WHERE rn = 1
"""

ONLINE_STORE_REFRESH_SQL = f"""
SELECT Turbine_ID, "timestamp", created_timestamp, {_F13} FROM (
  SELECT *, row_number() OVER (PARTITION BY Turbine_ID ORDER BY "timestamp" DESC, created_timestamp DESC) AS rn
  FROM feature_history
  WHERE Turbine_ID IS NOT NULL
    AND "timestamp" >= TIMESTAMPTZ '2024-01-01 00:00:00+00' AND "timestamp" <= TIMESTAMPTZ '2024-02-18 00:00:00+00')
WHERE rn = 1 AND created_timestamp > TIMESTAMPTZ '2024-05-09 02:00:00+00' - INTERVAL 30 DAY
"""

FEATURES_BY_REFERENCE_SQL = f"""
SELECT r.request_id, r.Turbine_ID, o.Rotor_Speed_RPM, o.Power_Output_kW, o.Thermal_Stress, o.Vibration_Level_mmps
FROM entity_requests r LEFT JOIN ({ONLINE_STORE_REFRESH_SQL}) o ON r.Turbine_ID = o.Turbine_ID
"""

STORE_PROFILE_SQL = """
SELECT min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
  count(DISTINCT Turbine_ID) AS turbines, list_sort(list(DISTINCT Turbine_ID)) AS turbine_ids, count(*) AS row_count
FROM feature_history
"""

ASSIGN_TIMESTAMPS_SQL = """
SELECT row_seq, Turbine_ID,
  TIMESTAMPTZ '2024-01-01 00:00:00+00' + (row_number() OVER (PARTITION BY Turbine_ID ORDER BY row_seq) - 1) * INTERVAL 1 HOUR
    AS "timestamp",
  TIMESTAMPTZ '2024-06-01 00:00:00+00' AS created_timestamp
FROM labelled_readings WHERE split = 'test'
"""

OFFLINE_FEATURES_SQL = """
SELECT Turbine_ID,
  TIMESTAMPTZ '2024-01-01 00:00:00+00' + (row_number() OVER (PARTITION BY Turbine_ID ORDER BY row_seq) - 1) * INTERVAL 1 HOUR
    AS "timestamp",
  TIMESTAMPTZ '2024-06-01 00:00:00+00' AS created_timestamp,
  Rotor_Speed_RPM, Wind_Speed_mps, Power_Output_kW, Gearbox_Oil_Temp_C, Generator_Bearing_Temp_C,
  Vibration_Level_mmps, Ambient_Temp_C, Humidity_pct,
  Gearbox_Oil_Temp_C - Generator_Bearing_Temp_C AS Thermal_Imbalance,
  CASE WHEN Rotor_Speed_RPM + 1e-5 = 0 THEN NULL ELSE Power_Output_kW / (Rotor_Speed_RPM + 1e-5) END AS Power_Efficiency,
  Gearbox_Oil_Temp_C - Ambient_Temp_C AS Thermal_Stress,
  CASE WHEN Rotor_Speed_RPM + 1e-5 = 0 THEN NULL ELSE Vibration_Level_mmps / (Rotor_Speed_RPM + 1e-5) END AS Vibration_per_RPM,
  Ambient_Temp_C * (Humidity_pct / 1e2) AS Heat_Humidity_Index
FROM labelled_readings WHERE split = 'test'
"""
