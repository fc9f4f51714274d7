"""Point-in-time (as-of) join of requests against a feature history.

For each request (key, time) take the newest history row of the same key with
``time - ttl <= timestamp <= time``, ties broken by the greatest created time.

Written as a union-and-window, never as a range join (a 730-day TTL makes a range join
quadratic per key). To keep a hot key from landing in one task, time is cut into
buckets: inside a (key, bucket) slice a running ``last(..., ignorenulls)`` finds the
match, and a small per-(key, bucket) table carries the newest earlier row into buckets
whose own slice has none.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfleet.schema import CREATED_TIME, EVENT_TIME, FEATURES, KEY

WEEK = timedelta(days=7)
ROWS_PER_SLICE = 5_000_000


def slice_width(requests: DataFrame, history: DataFrame, request_time: str, most: int = ROWS_PER_SLICE) -> timedelta:
    """A week, or as much less as leaves no turbine with more than ``most`` rows in a slice of time."""
    times = history.select(KEY, F.col(EVENT_TIME).alias("t")).union(requests.select(KEY, F.col(request_time).alias("t")))
    width = int(WEEK.total_seconds())
    if history.count() + requests.count() > most:
        slices = times.where(F.col(KEY).isNotNull())
        while width > 1:
            busiest = slices.groupBy(KEY, F.floor(F.unix_seconds("t") / width)).count().agg(F.max("count")).first()[0] or 0
            if busiest <= most:
                break
            width = max(1, width // -(-busiest // most))
    return timedelta(seconds=width)


def point_in_time_join(
    requests: DataFrame,
    history: DataFrame,
    request_time: str = "requested_at",
    ttl: timedelta = timedelta(days=730),
    features: list[str] | None = None,
    bucket: timedelta | None = None,
) -> DataFrame:
    """Requests with their as-of feature row (``feature_timestamp``, ``created_timestamp``, features).

    ``bucket`` is the width of the slices of time; by default it follows from the busiest turbine.
    """
    features = features or FEATURES
    width = int((bucket or slice_width(requests, history, request_time)).total_seconds())

    def bucket_of(c: str):
        return F.floor(F.unix_micros(F.col(c)) / F.lit(width * 1_000_000))

    payload = F.struct(
        F.col(EVENT_TIME).alias("feature_timestamp"), F.col(CREATED_TIME).alias("created_timestamp"), *[F.col(f) for f in features]
    )
    feats = history.where(F.col(KEY).isNotNull() & F.col(EVENT_TIME).isNotNull()).select(
        F.col(KEY).alias("_k"),
        bucket_of(EVENT_TIME).alias("_b"),
        F.col(EVENT_TIME).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(CREATED_TIME).alias("_c"),
        F.lit(None).cast("bigint").alias("_rid"),
        payload.alias("_p"),
    )
    reqs = requests.select(
        F.col(KEY).alias("_k"),
        bucket_of(request_time).alias("_b"),
        F.col(request_time).alias("_t"),
        F.lit(1).alias("_kind"),
        F.lit(None).cast("timestamp").alias("_c"),
        F.col("request_id").alias("_rid"),
        F.lit(None).cast(payload_type(history, features)).alias("_p"),
    )
    if "request_id" not in requests.columns:
        raise ValueError("requests need a request_id column")
    slice_w = (
        Window.partitionBy("_k", "_b").orderBy("_t", "_kind", "_c").rowsBetween(Window.unboundedPreceding, 0)
    )
    in_slice = (
        feats.unionByName(reqs)
        .withColumn("_m", F.last("_p", ignorenulls=True).over(slice_w))
        .where(F.col("_kind") == 1)
        .select("_k", "_b", "_t", "_rid", "_m")
    )
    # Newest row of each (key, bucket) holding history or requests, then carried forward.
    ptype = payload_type(history, features)
    per_bucket = feats.select("_k", "_b", F.col("_p").alias("_last")).unionByName(
        reqs.select("_k", "_b", F.lit(None).cast(ptype).alias("_last"))
    )
    newest = F.struct(F.col("_last.feature_timestamp"), F.col("_last.created_timestamp"))
    buckets = per_bucket.groupBy("_k", "_b").agg(F.max_by("_last", newest).alias("_last"))
    carry_w = Window.partitionBy("_k").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = buckets.select("_k", "_b", F.last("_last", ignorenulls=True).over(carry_w).alias("_carry"))
    matched = in_slice.join(carry, ["_k", "_b"], "left").select(
        "_rid", "_k", "_t", F.coalesce("_m", "_carry").alias("_match")
    )
    alive = F.col("_match.feature_timestamp") >= F.col("_t") - F.make_dt_interval(secs=F.lit(ttl.total_seconds()).cast("decimal(18, 6)"))
    resolved = matched.withColumn("_match", F.when(alive, F.col("_match")))
    return resolved.select(
        F.col("_rid").alias("request_id"),
        F.col("_k").alias(KEY),
        F.col("_t").alias(request_time),
        F.col("_match.feature_timestamp").alias("feature_timestamp"),
        F.col("_match.created_timestamp").alias("created_timestamp"),
        *[F.col(f"_match.{f}").alias(f) for f in features],
    )


def payload_type(history: DataFrame, features: list[str]) -> str:
    types = {f.name: f.dataType.simpleString() for f in history.schema.fields}
    parts = [f"feature_timestamp:{types[EVENT_TIME]}", f"created_timestamp:{types[CREATED_TIME]}"]
    parts += [f"{f}:{types[f]}" for f in features]
    return "struct<" + ",".join(parts) + ">"


# Reference SQL (DuckDB): the newest history row at or before each request, within the TTL.
POINT_IN_TIME_JOIN_SQL = """
SELECT r.request_id, r.Turbine_ID, r.requested_at, m."timestamp" AS feature_timestamp, m.created_timestamp,
  m.Rotor_Speed_RPM, m.Wind_Speed_mps, m.Power_Output_kW, m.Gearbox_Oil_Temp_C, m.Generator_Bearing_Temp_C,
  m.Vibration_Level_mmps, m.Ambient_Temp_C, m.Humidity_pct, m.Thermal_Imbalance, m.Power_Efficiency,
  m.Thermal_Stress, m.Vibration_per_RPM, m.Heat_Humidity_Index
FROM entity_requests r LEFT JOIN LATERAL (
  SELECT * FROM feature_history h
  WHERE h.Turbine_ID = r.Turbine_ID AND h."timestamp" <= r.requested_at
    AND h."timestamp" >= r.requested_at - INTERVAL 730 DAY
  ORDER BY h."timestamp" DESC, h.created_timestamp DESC LIMIT 1) m ON true
"""
