"""Maintenance alerts: unbroken runs of abnormal diagnoses of a turbine.

A turbine's diagnoses are put in order inside time slices, so no task holds all of a busy
turbine. A slice knows each run in it, and how it begins and ends. A run that touches the
start of its slice belongs to the alert left open by the slices before it, if there is one;
only that is carried from slice to slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from windfleet.functions import decision as D
from windfleet.operators.decisions import CUMULATED_RISK_SQL, DECISION_CASCADE_SQL
from windfleet.operators.kpi import present_reading
from windfleet.schema import KEY


def alert_episodes(scores: DataFrame, slice_hours: int = 24, t: D.Thresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    """One row per alert of ``scores`` (score_id, scored_at, Turbine_ID and three probabilities).

    An alert holds a turbine's diagnoses, in order of ``scored_at`` and ``score_id``, from one
    that is not normal until the next that is; ``ended_at`` is the time of that one, and null
    while the alert is open. Rows without a turbine or with invalid probabilities don't count.
    """
    d = D.decide(F.col("prob_normal"), F.col("prob_suggested"), F.col("prob_urgent"), t)
    rows = scores.where(F.col(KEY).isNotNull() & F.col("scored_at").isNotNull()).select(
        KEY,
        F.floor(F.unix_seconds("scored_at") / (3600 * slice_hours)).alias("slice"),
        F.struct("scored_at", "score_id").alias("at"),
        d["error"].alias("error"),
        d["predicted_label"].alias("label"),
        D.cumulated_risk_pct(F.col("prob_suggested"), F.col("prob_urgent")).alias("risk"),
    )
    rows = rows.where("error is null").withColumn("alert", F.col("label") > 0)

    inside = Window.partitionBy(KEY, "slice").orderBy("at")
    before, after = F.lag("alert").over(inside), F.lead("at.scored_at").over(inside)
    marked = rows.select("*", F.coalesce(before != F.col("alert"), F.lit(True)).cast("int").alias("begins"), after.alias("next_at"))
    runs = marked.withColumn("run", F.sum("begins").over(inside)).groupBy(KEY, "slice", "run", "alert")
    runs = runs.agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.max_by("next_at", "at").alias("next_at"),
        F.count("*").alias("diagnoses"), F.max("label").alias("worst_label"), F.max("risk").alias("peak_risk_pct"),
    )

    ends = runs.groupBy(KEY, "slice").agg(
        F.min_by("alert", "run").alias("starts_alert"), F.max_by("alert", "run").alias("ends_alert"),
        F.max("run").alias("runs"), F.max("first").alias("last_start"), F.min("first.scored_at").alias("first_at"),
    )
    slices = Window.partitionBy(KEY).orderBy("slice")
    follows = F.coalesce(F.lag("ends_alert").over(slices), F.lit(False))
    ends = ends.withColumn("follows", follows & F.col("starts_alert")).withColumn("next_slice_at", F.lead("first_at").over(slices))
    # The start of the alert that a slice leaves open, unless it came into the slice open.
    opened = F.when(F.col("ends_alert") & ((F.col("runs") > 1) | ~F.col("follows")), F.col("last_start"))
    carried = F.last(F.col("opened"), ignorenulls=True).over(slices.rowsBetween(Window.unboundedPreceding, -1))
    ends = ends.withColumn("opened", opened).withColumn("carried", F.when(F.col("follows"), carried))

    joined = runs.where("alert").join(ends.select(KEY, "slice", "carried", "next_slice_at"), [KEY, "slice"])
    start = F.when(F.col("run") == 1, F.coalesce("carried", "first")).otherwise(F.col("first"))
    episodes = joined.groupBy(KEY, start.alias("start")).agg(
        F.max("last.scored_at").alias("last_alert_at"),
        F.max_by(F.coalesce("next_at", "next_slice_at"), "last").alias("ended_at"),
        F.sum("diagnoses").alias("diagnoses"), F.max("worst_label").alias("worst_label"), F.max("peak_risk_pct").alias("peak_risk_pct"),
    )
    return episodes.select(
        KEY, F.col("start.score_id").alias("first_score_id"), F.col("start.scored_at").alias("started_at"),
        "last_alert_at", "ended_at", "diagnoses", "worst_label", "peak_risk_pct",
    )


def maintenance_worklist(scores: DataFrame, telemetry: DataFrame, t: D.Thresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    """The turbines whose alert is still open, most urgent first, with their mean power.

    Decisions are those of the turbine's last valid diagnosis in ``scores``. Turbines without
    readings in ``telemetry`` stay on the list. Only the list itself, one short row per turbine,
    is numbered in one task.
    """
    d = D.decide(F.col("prob_normal"), F.col("prob_suggested"), F.col("prob_urgent"), t)
    shown = ["predicted_label", "rule_id", "cumulated_risk_pct"]
    valid = scores.where(F.col(KEY).isNotNull() & F.col("scored_at").isNotNull() & d["error"].isNull())
    last = valid.groupBy(KEY).agg(F.max(F.struct("scored_at", "score_id", *[d[c].alias(c) for c in shown])).alias("last"))
    alerts = alert_episodes(scores, t=t).where("ended_at is null").select(KEY, F.col("started_at").alias("alert_since"))
    power = telemetry.groupBy(KEY).agg(F.avg(present_reading("Power_Output_kW")).alias("avg_power_kw"))
    listed = alerts.join(last, KEY).join(power, KEY, "left")
    rows = listed.select(KEY, "alert_since", "last.score_id", *[f"last.{c}" for c in shown], "avg_power_kw")
    urgency = Window.orderBy(F.desc("predicted_label"), F.desc("cumulated_risk_pct"), "alert_since", KEY)
    return rows.select(F.row_number().over(urgency).alias("position"), "*")


# Reference SQL (DuckDB, over score_log).
ALERT_EPISODES_SQL = f"""
WITH s AS (
  SELECT l.Turbine_ID, l.score_id, l.scored_at, d.predicted_label AS label, r.cumulated_risk_pct AS risk,
    lead(l.scored_at) OVER w AS next_at,
    row_number() OVER w - row_number() OVER (PARTITION BY l.Turbine_ID, d.predicted_label > 0 ORDER BY l.scored_at, l.score_id) AS run
  FROM score_log l JOIN ({DECISION_CASCADE_SQL}) d USING (score_id) JOIN ({CUMULATED_RISK_SQL}) r USING (score_id)
  WHERE l.Turbine_ID IS NOT NULL AND d.error IS NULL
  WINDOW w AS (PARTITION BY l.Turbine_ID ORDER BY l.scored_at, l.score_id))
SELECT Turbine_ID, first(score_id ORDER BY scored_at, score_id) AS first_score_id, min(scored_at) AS started_at,
  max(scored_at) AS last_alert_at, last(next_at ORDER BY scored_at, score_id) AS ended_at,
  count(*) AS diagnoses, max(label) AS worst_label, max(risk) AS peak_risk_pct
FROM s WHERE label > 0 GROUP BY Turbine_ID, run
"""

# Reference SQL (DuckDB, over score_log and telemetry).
MAINTENANCE_WORKLIST_SQL = f"""
WITH d AS (
  SELECT l.Turbine_ID, l.score_id, d.predicted_label, d.rule_id, r.cumulated_risk_pct
  FROM score_log l JOIN ({DECISION_CASCADE_SQL}) d USING (score_id) JOIN ({CUMULATED_RISK_SQL}) r USING (score_id)
  WHERE l.Turbine_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY l.Turbine_ID ORDER BY l.scored_at DESC, l.score_id DESC) = 1),
p AS (SELECT Turbine_ID, avg(Power_Output_kW) AS avg_power_kw FROM telemetry WHERE NOT isnan(Power_Output_kW) GROUP BY Turbine_ID)
SELECT row_number() OVER (ORDER BY predicted_label DESC, cumulated_risk_pct DESC, started_at, Turbine_ID) AS position,
  Turbine_ID, started_at AS alert_since, score_id, predicted_label, rule_id, cumulated_risk_pct, avg_power_kw
FROM ({ALERT_EPISODES_SQL}) e JOIN d USING (Turbine_ID) LEFT JOIN p USING (Turbine_ID) WHERE ended_at IS NULL
"""
