"""Latest value per turbine, three ways.

Each is one ``groupBy(Turbine_ID)`` of ``max_by`` aggregates. ``max_by`` is a declarative
aggregate with a partial (map-side) phase, so each input partition reduces its rows to
one candidate per turbine before the shuffle; a turbine holding a third of all rows
still sends only one row per partition. Ranking by a struct makes Spark sort each
partition by turbine first; one wide decimal would avoid that, but takes longer to build.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.schema import EVENT_TIME, KEY, SENSORS


def present(c: str) -> Column:
    col = F.col(c)
    return col.isNotNull() & ~F.isnan(col)


def event_rank() -> Column:
    """Orders readings by (timestamp, seq)."""
    return F.struct(F.col(EVENT_TIME), F.col("seq"))


def latest_per_entity(telemetry: DataFrame, order: str = "event", values: list[str] | None = None) -> DataFrame:
    """Per turbine, each value column's latest present (non-null, non-NaN) value.

    ``order="event"``: latest is the greatest (timestamp, seq); rows without a time or key
    are ignored. ``order="arrival"``: latest is the greatest seq only, event time plays no
    part (the behaviour of an online row that late events overwrite).
    """
    values = values or SENSORS
    if order == "event":
        rows = telemetry.where(F.col(KEY).isNotNull() & F.col(EVENT_TIME).isNotNull())
        rank = event_rank()
        head = [
            F.max(EVENT_TIME).alias(EVENT_TIME),
            F.max_by(F.col("seq"), rank).alias("seq"),
        ]
        lead_cols = [KEY, EVENT_TIME, "seq"]
    elif order == "arrival":
        rows = telemetry.where(F.col(KEY).isNotNull())
        rank = F.col("seq")
        head = [
            F.max("seq").alias("last_seq"),
            F.max_by(F.col(EVENT_TIME), rank).alias(EVENT_TIME),
        ]
        lead_cols = [KEY, "last_seq", EVENT_TIME]
    else:
        raise ValueError("order must be 'event' or 'arrival'")
    per_value = [F.max_by(F.col(c), F.when(present(c), rank)).alias(c) for c in values]
    return rows.groupBy(KEY).agg(*head, *per_value).select(*lead_cols, *values)


def latest_row_per_entity(telemetry: DataFrame) -> DataFrame:
    """Per turbine, its whole latest row by (timestamp, seq), values as stored."""
    rows = telemetry.where(F.col(KEY).isNotNull() & F.col(EVENT_TIME).isNotNull())
    others = [c for c in rows.columns if c != KEY]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), event_rank())
    return rows.groupBy(KEY).agg(best.alias("r")).select(KEY, *[F.col(f"r.{c}").alias(c) for c in others])


# Reference SQL (DuckDB, tables as views by name).
LATEST_PER_ENTITY_SQL = (
    "SELECT Turbine_ID, max(\"timestamp\") AS \"timestamp\", arg_max(seq, (\"timestamp\", seq)) AS seq, "
    + ", ".join(f"arg_max({c}, (\"timestamp\", seq)) FILTER (WHERE {c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan%')) AS {c}" for c in SENSORS)
    + " FROM telemetry WHERE Turbine_ID IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY Turbine_ID"
)

LATEST_ROW_PER_ENTITY_SQL = (
    "SELECT Turbine_ID, arg_max(seq, (\"timestamp\", seq)) AS seq, max(\"timestamp\") AS \"timestamp\", "
    + ", ".join(f"arg_max_null({c}, (\"timestamp\", seq)) AS {c}" for c in SENSORS)
    + " FROM telemetry WHERE Turbine_ID IS NOT NULL AND \"timestamp\" IS NOT NULL GROUP BY Turbine_ID"
)

LATEST_PER_ENTITY_ARRIVAL_SQL = (
    "SELECT Turbine_ID, max(seq) AS last_seq, arg_max_null(\"timestamp\", seq) AS \"timestamp\", "
    + ", ".join(f"arg_max({c}, seq) FILTER (WHERE {c} IS NOT NULL AND NOT (lower(CAST({c} AS VARCHAR)) LIKE '%nan%')) AS {c}" for c in SENSORS)
    + " FROM telemetry WHERE Turbine_ID IS NOT NULL GROUP BY Turbine_ID"
)
