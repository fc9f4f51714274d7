"""What the decision cascade makes of a model's scores: its mistakes, other thresholds, and risk over time.

Input rows carry ``prob_normal``, ``prob_suggested`` and ``prob_urgent`` as a model gives
them. Every report counts its rows in one grouped aggregation, which combines before the
shuffle; what follows works on the counts alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfleet.functions import decision as D
from windfleet.operators.decisions import PN, PS, PU
from windfleet.operators.evaluation import argmax_label
from windfleet.schema import KEY, LABEL, LABEL_NAMES

PERCENTS = range(5, 100, 5)


def _decided(t: D.Thresholds) -> Column:
    return D.label_of_rule(D.rule_id(F.col(PS), F.col(PU), t))


def decision_backtest(scored: DataFrame, t: D.Thresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    """How often each true label gets each label, by the cascade and by the most probable class.

    Always one row per decider and true label, with zeros where there are no such readings.
    """
    deciders = {"most_probable": argmax_label([F.col(PN), F.col(PS), F.col(PU)]), "cascade": _decided(t)}
    labelled = scored.select(F.col(LABEL).alias("true_label"), *[label.alias(name) for name, label in deciders.items()])

    def counts(decider: str, true: int) -> Column:
        is_true = F.col("true_label") == true
        predicted = [F.count_if(is_true & (F.col(decider) == label)).alias(f"predicted_{label}") for label in LABEL_NAMES]
        return F.struct(F.lit(decider).alias("decider"), F.lit(true).alias("true_label"), F.count_if(is_true).alias("row_count"), *predicted)

    return labelled.agg(F.array(*[counts(d, true) for d in deciders for true in LABEL_NAMES]).alias("rows")).select(F.inline("rows"))


def threshold_sweep(scored: DataFrame, percents: Sequence[int] = PERCENTS) -> DataFrame:
    """Missed faults and false alarms under every combination of the three thresholds.

    ``percents`` ascend, and each threshold takes all of them. Readings are counted by how many
    values each of their chances reaches. A setting finds a reading normal if all three stay below
    it, so running sums along the three axes give the counts of every setting.
    """
    percents = list(percents)

    def reached(chance: Column) -> Column:
        return reduce(add, [(chance >= F.lit(pct / 100)).cast("int") for pct in percents])

    axes = {"urgent": reached(F.col(PU)), "suggested": reached(F.col(PS)), "cumulated": reached(F.col(PS) + F.col(PU))}
    counted = scored.groupBy(*[level.alias(name) for name, level in axes.items()]).agg(
        F.count_if(F.col(LABEL) > 0).alias("faults"), F.count_if(F.col(LABEL) == 2).alias("urgent_faults"), F.count_if(F.col(LABEL) == 0).alias("normal")
    )
    levels = len(percents) + 1
    places = [F.floor(F.col("id") / levels**i) % levels for i in range(len(axes))]
    cells = scored.sparkSession.range(levels ** len(axes)).select(*[p.cast("int").alias(name) for p, name in zip(places, axes, strict=True)])
    below = cells.join(counted, list(axes), "left").fillna(0)
    for axis in axes:
        upto = Window.partitionBy(*[other for other in axes if other != axis]).orderBy(axis)
        below = below.select(*axes, *[F.sum(n).over(upto).alias(n) for n in ("faults", "urgent_faults", "normal")])
    missed_urgent = F.max("urgent_faults").over(Window.partitionBy("urgent"))
    all_normal = F.max("normal").over(Window.partitionBy())
    result = below.select(
        *axes, F.col("faults").alias("missed_faults"), missed_urgent.alias("missed_urgent"), (all_normal - F.col("normal")).alias("false_alarms")
    )
    values = F.array(*[F.lit(pct) for pct in percents])
    chosen = result.where(F.greatest(*axes) < len(percents))
    return chosen.select(*[F.get(values, F.col(axis)).alias(f"{axis}_pct") for axis in axes], "missed_faults", "missed_urgent", "false_alarms")


def risk_history(scored: DataFrame, t: D.Thresholds = D.DEFAULT_THRESHOLDS) -> DataFrame:
    """Per turbine and day of ``timestamp``: readings, those decided as faults, and their risk in percent."""
    risk = 100 * (F.col(PS) + F.col(PU))
    decided = scored.select(KEY, F.to_date("timestamp").alias("day"), _decided(t).alias("label"), risk.alias("risk"))
    return decided.groupBy(KEY, "day").agg(
        F.count("*").alias("readings"), F.count_if(F.col("label") == 1).alias("suggested"), F.count_if(F.col("label") == 2).alias("urgent"),
        F.avg("risk").alias("mean_risk_pct"), F.max("risk").alias("peak_risk_pct"),
    )
