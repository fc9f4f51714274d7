"""Training-serving skew: how the features served differ from those a model was trained on.

The population stability index compares the shares of ten bins, whose edges are exact deciles
of the training values. Deciles of all features are found together: counts of distinct values
are cut into slices at approximate quantiles, the slices' totals say which of them hold a
decile, and only these are put in order, each on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfleet.functions.features import FEATURES_TRAINING_SQL
from windfleet.schema import DERIVED, FEATURES, SENSORS

BINS, SLICES = 10, 200


def _present(name: str) -> Column:
    value = F.col(name).cast("double")
    return F.when(~F.isnan(value), value)


def exact_quantiles(rows: DataFrame, columns: list[str], parts: int = BINS, slices: int = SLICES) -> dict[str, list[float]]:
    """Per column, for k = 1 to ``parts`` - 1, the smallest value with at least k/``parts`` of the values at or below it.

    Null and NaN don't count. A column without values has no quantiles.
    """
    cells = F.array(*[F.struct(F.lit(i).alias("column"), _present(c).alias("value")) for i, c in enumerate(columns)])
    counts = rows.select(F.explode(cells).alias("cell")).select("cell.*").where("value is not null")
    counts = counts.groupBy("column", "value").agg(F.count("*").alias("n"))
    cuts = counts.groupBy("column").agg(F.percentile_approx("value", [i / slices for i in range(1, slices)], 10 * slices).alias("cuts"))
    placed = counts.join(F.broadcast(cuts), "column").select(  # one row for each column
        "column", "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("slice")
    )
    totals = placed.groupBy("column", "slice").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("column").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    sums = totals.select("column", "slice", (F.sum("n").over(order) - F.col("n")).alias("before"), "n", F.sum("n").over(Window.partitionBy("column")).alias("total"))
    ranks = F.sequence(F.lit(1), F.lit(parts - 1))
    wanted = sums.select("*", F.explode(ranks).alias("k")).where("before * {0} < k * total and (before + n) * {0} >= k * total".format(parts))
    near = wanted.groupBy("column", "slice").agg(F.first("before").alias("before"), F.first("total").alias("total"), F.collect_list("k").alias("ks"))
    within = Window.partitionBy("column", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = placed.join(F.broadcast(near), ["column", "slice"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    found = ranked.select("column", "value", "upto", "total", F.explode("ks").alias("k")).where(F.col("upto") * parts >= F.col("k") * F.col("total"))
    out: dict[str, list[float]] = {c: [] for c in columns}
    for row in found.groupBy("column", "k").agg(F.min("value").alias("value")).orderBy("column", "k").collect():
        out[columns[row["column"]]].append(row.value)
    return out


def _binned(rows: DataFrame, edges: dict[str, list[float]]) -> dict[str, tuple[int, float | None, list[int]]]:
    """Per feature the number of values, their mean, and the number in each bin, from one pass."""
    sums = []
    for name, own in edges.items():
        value = _present(name)
        bins = sum(((value > edge).cast("int") for edge in own), F.lit(0))
        sums += [F.count(value).alias(f"n_{name}"), F.avg(value).alias(f"mean_{name}")]
        sums += [F.count(F.when(value.isNotNull() & (bins == b), 1)).alias(f"{b}_{name}") for b in range(BINS)]
    row = rows.agg(*sums).first()
    return {c: (row[f"n_{c}"], row[f"mean_{c}"], [row[f"{b}_{c}"] for b in range(BINS)]) for c in edges}


def training_serving_skew(trained: DataFrame, served: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature, in model order: values and means on both sides, and the stability index.

    Both tables hold the ``features`` as columns. Null and NaN don't count; without values on a
    side, its mean and the index are null.
    """
    edges = exact_quantiles(trained, features)
    one, two = _binned(trained, edges), _binned(served, edges)
    rows = [(i + 1, c, one[c][0], two[c][0], one[c][1], two[c][1], one[c][2], two[c][2]) for i, c in enumerate(features)]
    spark = trained.sparkSession
    schema = "position int, feature string, training_values long, served_values long, training_mean double, served_mean double, p array<long>, q array<long>"
    table = spark.createDataFrame(rows, schema)

    def shares(counts: str, total: str) -> Column:
        return F.transform(counts, lambda n: (n + 1) / (F.col(total) + BINS))

    terms = F.zip_with(shares("p", "training_values"), shares("q", "served_values"), lambda p, q: (q - p) * F.log(q / p))
    psi = F.when((F.col("training_values") > 0) & (F.col("served_values") > 0), F.aggregate(terms, F.lit(0.0), lambda a, b: a + b))
    return table.withColumn("psi", psi).drop("p", "q")


# Reference SQL (DuckDB, over labelled_readings and feature_history).
_LONG = " UNION ALL ".join(
    f"SELECT {i + 1} AS position, '{c}' AS feature, CAST({c} AS DOUBLE) AS v FROM {{0}}" for i, c in enumerate(FEATURES)
)
TRAINING_SERVING_SKEW_SQL = f"""
WITH m AS (SELECT {", ".join("r." + c for c in SENSORS)}, {", ".join("f." + c for c in DERIVED)}
  FROM labelled_readings r JOIN ({FEATURES_TRAINING_SQL}) f USING (row_seq) WHERE r.split = 'train'),
t AS (SELECT * FROM ({_LONG.format("m")}) WHERE v IS NOT NULL AND NOT isnan(v)),
s AS (SELECT * FROM ({_LONG.format("feature_history")}) WHERE v IS NOT NULL AND NOT isnan(v)),
c AS (SELECT position, v, count(*) OVER (PARTITION BY position ORDER BY v) AS upto, count(*) OVER (PARTITION BY position) AS n FROM t),
e AS (SELECT position, k, min(v) AS edge FROM c, range(1, 10) r(k) WHERE upto * 10 >= k * n GROUP BY ALL),
b AS (SELECT position, b FROM range(1, 14) p(position), range(0, 10) r(b)),
tb AS (SELECT position, b, count(*) AS n FROM (
  SELECT t.position, t.v, (SELECT count(*) FROM e WHERE e.position = t.position AND e.edge < t.v) AS b FROM t) GROUP BY ALL),
sb AS (SELECT position, b, count(*) AS n FROM (
  SELECT s.position, s.v, (SELECT count(*) FROM e WHERE e.position = s.position AND e.edge < s.v) AS b FROM s) GROUP BY ALL),
tn AS (SELECT position, any_value(feature) AS feature, count(*) AS training_values, avg(v) AS training_mean FROM t GROUP BY position),
sn AS (SELECT position, count(*) AS served_values, avg(v) AS served_mean FROM s GROUP BY position),
x AS (SELECT b.position, (coalesce(tb.n, 0) + 1) / (training_values + 1e1) AS p, (coalesce(sb.n, 0) + 1) / (served_values + 1e1) AS q
  FROM b LEFT JOIN tb USING (position, b) LEFT JOIN sb USING (position, b) JOIN tn USING (position) JOIN sn USING (position))
SELECT CAST(position AS INTEGER) AS position, feature, training_values, served_values, training_mean, served_mean, psi
FROM tn JOIN sn USING (position) JOIN (SELECT position, sum((q - p) * ln(q / p)) AS psi FROM x GROUP BY position) USING (position)
"""
