"""Training-set statistics and classifier evaluation, as aggregations.

Metrics are computed from a 3x3 count grid built with one partially-aggregated
``groupBy``; everything after that works on at most nine rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfleet.schema import LABEL, LABEL_NAMES, NUM_CLASSES, UNKNOWN_LABEL


def label_name(label: Column) -> Column:
    expr = F.lit(UNKNOWN_LABEL)
    for k in sorted(LABEL_NAMES, reverse=True):
        expr = F.when(label == k, F.lit(LABEL_NAMES[k])).otherwise(expr)
    return expr


def label_distribution(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """Per label: its name, row count and percent of all rows, ascending by label."""
    counts = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("row_count"))
    total = F.sum("row_count").over(Window.partitionBy())
    return counts.select(
        F.col("label").cast("int").alias("label"),
        label_name(F.col("label")).alias("label_name"),
        "row_count",
        (F.lit(100.0) * F.col("row_count") / total).alias("pct"),
    ).orderBy("label")


def class_weights(rows: DataFrame, label: str = LABEL) -> DataFrame:
    """One row per class: weight = n / (k * n_class). At most one row per label value."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    whole = Window.partitionBy()
    return counts.select(
        label,
        (F.sum("_nc").over(whole) / (F.count(F.lit(1)).over(whole) * F.col("_nc"))).alias("weight"),
    )


def balanced_weights(rows: DataFrame, label: str = LABEL, id_col: str = "row_seq") -> DataFrame:
    """Each row with its balanced class weight (the per-class table is broadcast: one row per class)."""
    weights = class_weights(rows, label)
    return rows.join(F.broadcast(weights), label, "inner").select(id_col, label, "weight")


def argmax_label(scores: list[Column]) -> Column:
    """Index of the greatest score, lowest index on ties; null if any score is null."""
    best = F.lit(0)
    best_val = scores[0]
    for i, s in enumerate(scores[1:], start=1):
        best = F.when(s > best_val, F.lit(i)).otherwise(best)
        best_val = F.greatest(best_val, s)
    any_null = F.lit(False)
    for s in scores:
        any_null = any_null | s.isNull()
    return F.when(~any_null, best)


def stand_in_predictions(rows: DataFrame, id_col: str = "row_seq", label: str = LABEL) -> DataFrame:
    """Predicted class from arithmetic stand-in scores (normal, 2x suggested, 3x urgent)."""
    ps = (F.col("Gearbox_Oil_Temp_C") - F.lit(50.0)) / F.lit(151.0)
    pu = (F.col("Vibration_Level_mmps") - F.lit(0.5)) / F.lit(19.7)
    pn = (F.lit(1.0) - ps) - pu
    pred = argmax_label([pn, F.lit(2.0) * ps, F.lit(3.0) * pu])
    return rows.select(id_col, F.col(label).alias("label"), pred.cast("int").alias("predicted_label"))


def accuracy(pred: DataFrame) -> DataFrame:
    """Percent of rows predicted correctly, over rows with a prediction."""
    scored = pred.where(F.col("predicted_label").isNotNull())
    return scored.agg(
        (F.lit(100.0) * F.sum((F.col("predicted_label") == F.col("label")).cast("long")) / F.count(F.lit(1))).alias(
            "accuracy_pct"
        ),
        F.count(F.lit(1)).alias("row_count"),
    )


def confusion_matrix(pred: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """All ``classes`` x ``classes`` (true, predicted) cells with their counts, 0 when empty."""
    spark = pred.sparkSession
    counts = (
        pred.where(F.col("predicted_label").isNotNull())
        .groupBy(F.col("label").cast("int").alias("true_label"), F.col("predicted_label").cast("int").alias("predicted_label"))
        .agg(F.count(F.lit(1)).alias("count"))
    )
    grid = spark.createDataFrame(
        [(t, p) for t in range(classes) for p in range(classes)], "true_label int, predicted_label int"
    )
    return (
        grid.join(counts, ["true_label", "predicted_label"], "left")
        .select("true_label", "predicted_label", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
        .orderBy("true_label", "predicted_label")
    )


def classification_report(cm: DataFrame, classes: int = NUM_CLASSES) -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted averages."""
    tp = F.sum(F.when(F.col("true_label") == F.col("predicted_label"), F.col("count")).otherwise(0))
    by_true = cm.groupBy(F.col("true_label").alias("c")).agg(F.sum("count").alias("support"), tp.alias("tp"))
    by_pred = cm.groupBy(F.col("predicted_label").alias("c")).agg(F.sum("count").alias("predicted"))
    per = by_true.join(by_pred, "c", "full").fillna(0, ["support", "tp", "predicted"])
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("predicted").cast("double")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("support").cast("double")), F.lit(0.0))
    rows = per.select("c", precision.alias("precision"), recall.alias("recall"), "support", "tp")
    f1 = F.coalesce(
        F.try_divide(F.lit(2.0) * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    rows = rows.withColumn("f1", f1)
    name = F.concat(F.lit("Label "), F.col("c").cast("string"), F.lit(" ("), label_name(F.col("c")), F.lit(")"))
    per_class = rows.select(
        F.col("c").alias("_order"), name.alias("row_name"), "precision", "recall", "f1", F.col("support").cast("bigint").alias("support")
    )
    totals = rows.agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("wp"),
        (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("wr"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n").cast("double")), F.lit(0.0))
    summary = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit(classes).alias("_order"), F.lit("accuracy").alias("row_name"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), acc.alias("f1"), F.col("n").cast("bigint").alias("support")),
                F.struct(F.lit(classes + 1).alias("_order"), F.lit("macro avg").alias("row_name"), F.col("mp").alias("precision"),
                         F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support")),
                F.struct(F.lit(classes + 2).alias("_order"), F.lit("weighted avg").alias("row_name"), F.col("wp").alias("precision"),
                         F.col("wr").alias("recall"), F.col("wf").alias("f1"), F.col("n").cast("bigint").alias("support")),
            )
        ).alias("_s")
    ).select("_s.*")
    return per_class.unionByName(summary).orderBy("_order").drop("_order")


# Reference SQL (DuckDB, tables as views by name).
LABEL_DISTRIBUTION_SQL = """
SELECT CAST(Maintenance_Label AS INTEGER) AS label,
  CASE Maintenance_Label WHEN 0 THEN 'Normal (Healthy)' WHEN 1 THEN 'Maintenance Suggested'
       WHEN 2 THEN 'Immediate Maintenance Required' ELSE 'Unknown' END AS label_name,
  count(*) AS row_count,
  1e2 * count(*) / sum(count(*)) OVER () AS pct
FROM labelled_readings WHERE split = 'train' GROUP BY Maintenance_Label ORDER BY label
"""

BALANCED_WEIGHTS_SQL = """
WITH t AS (SELECT * FROM labelled_readings WHERE split = 'train'),
c AS (SELECT Maintenance_Label, count(*) AS nc FROM t GROUP BY 1),
k AS (SELECT sum(nc) AS n, count(*) AS k FROM c)
SELECT t.row_seq, t.Maintenance_Label, CAST(k.n AS DOUBLE) / (k.k * c.nc) AS weight
FROM t JOIN c USING (Maintenance_Label) CROSS JOIN k
"""

PREDICT_LABEL_SQL = """
WITH s AS (
  SELECT row_seq, Maintenance_Label AS label,
    (Gearbox_Oil_Temp_C - 5e1) / 151e0 AS ps, (Vibration_Level_mmps - 5e-1) / 19.7e0 AS pu
  FROM labelled_readings WHERE split = 'test'),
t AS (SELECT row_seq, label, (1e0 - ps) - pu AS a, 2e0 * ps AS b, 3e0 * pu AS c FROM s)
SELECT row_seq, CAST(label AS INTEGER) AS label,
  CAST(CASE WHEN a IS NULL OR b IS NULL OR c IS NULL THEN NULL
       WHEN a >= b AND a >= c THEN 0 WHEN b >= c THEN 1 ELSE 2 END AS INTEGER) AS predicted_label
FROM t
"""

ACCURACY_SQL = f"""
SELECT 1e2 * sum(CASE WHEN predicted_label = label THEN 1 ELSE 0 END) / count(*) AS accuracy_pct,
       count(*) AS row_count
FROM ({PREDICT_LABEL_SQL}) WHERE predicted_label IS NOT NULL
"""

CONFUSION_MATRIX_SQL = f"""
WITH p AS (SELECT * FROM ({PREDICT_LABEL_SQL}) WHERE predicted_label IS NOT NULL),
g AS (SELECT CAST(t AS INTEGER) AS true_label, CAST(q AS INTEGER) AS predicted_label
      FROM range(3) a(t), range(3) b(q))
SELECT g.true_label, g.predicted_label,
  (SELECT count(*) FROM p WHERE p.label = g.true_label AND p.predicted_label = g.predicted_label) AS count
FROM g ORDER BY 1, 2
"""

CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
per AS (
  SELECT c,
    (SELECT sum(count) FROM cm WHERE true_label = c) AS support,
    (SELECT sum(count) FROM cm WHERE predicted_label = c) AS predicted,
    (SELECT sum(count) FROM cm WHERE true_label = c AND predicted_label = c) AS tp
  FROM range(3) r(c)),
m AS (
  SELECT c, support, tp,
    CASE WHEN predicted = 0 THEN 0e0 ELSE CAST(tp AS DOUBLE) / predicted END AS precision,
    CASE WHEN support = 0 THEN 0e0 ELSE CAST(tp AS DOUBLE) / support END AS recall
  FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0e0 ELSE 2e0 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT 'Label ' || c || ' (' || CASE c WHEN 0 THEN 'Normal (Healthy)' WHEN 1 THEN 'Maintenance Suggested'
       ELSE 'Immediate Maintenance Required' END || ')' AS row_name, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CAST(sum(tp) AS DOUBLE) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
"""
