"""From three class probabilities to a maintenance decision.

A probability triple is first validated (each in [0, 1], sum within 0.05 of 1). Valid
triples go through a first-match threshold cascade on the unrounded values:

1. urgent >= 0.20                    -> label 2
2. suggested >= 0.25                 -> label 1
3. suggested + urgent >= 0.35        -> label 1 (cumulated abnormal risk)
4. otherwise                         -> label 0

Thresholds are parameters. All expressions are plain ``when`` chains, so a whole table of
scores is decided inside one codegen stage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from windfleet.functions.numeric import format_fixed, round_half_even
from windfleet.schema import LABEL_NAMES

# Status icon shown for each label (green, yellow, red circle).
LABEL_ICONS: dict[int, str] = {0: "\U0001F7E2", 1: "\U0001F7E1", 2: "\U0001F534"}

RANGE_ERROR = "range"
SUM_ERROR = "sum"


@dataclass(frozen=True)
class Thresholds:
    """Decision thresholds, inclusive, on the unrounded probabilities."""

    urgent: float = 0.20
    suggested: float = 0.25
    cumulated: float = 0.35
    sum_tolerance: float = 0.05


DEFAULT_THRESHOLDS = Thresholds()


def _bad(p: Column) -> Column:
    return p.isNull() | F.isnan(p) | (p < F.lit(0.0)) | (p > F.lit(1.0))


def probability_error(pn: Column, ps: Column, pu: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """'range', 'sum' or null for a probability triple."""
    total = (pn + ps) + pu
    return (
        F.when(_bad(pn) | _bad(ps) | _bad(pu), F.lit(RANGE_ERROR))
        .when(F.abs(total - F.lit(1.0)) > F.lit(t.sum_tolerance), F.lit(SUM_ERROR))
        .otherwise(F.lit(None).cast("string"))
    )


def strict_probability_check(error: Column) -> Column:
    """Fails the query at the first invalid triple (strict mode); else passes ``error`` on."""
    return F.when(
        error.isNotNull(), F.raise_error(F.concat(F.lit("invalid probability triple: "), error))
    ).otherwise(error)


def rule_id(ps: Column, pu: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Number of the first cascade rule that matches (1 to 4)."""
    return (
        F.when(pu >= F.lit(t.urgent), F.lit(1))
        .when(ps >= F.lit(t.suggested), F.lit(2))
        .when((ps + pu) >= F.lit(t.cumulated), F.lit(3))
        .otherwise(F.lit(4))
    )


def _by_rule(rule: Column, values: dict[int, object]) -> Column:
    expr = None
    for r, v in values.items():
        expr = F.when(rule == r, F.lit(v)) if expr is None else expr.when(rule == r, F.lit(v))
    return expr


def label_of_rule(rule: Column) -> Column:
    return _by_rule(rule, {1: 2, 2: 1, 3: 1, 4: 0}).cast("int")


def status_of_label(label: Column) -> Column:
    return _by_rule(label, LABEL_NAMES).cast("string")


def icon_of_label(label: Column) -> Column:
    return _by_rule(label, LABEL_ICONS).cast("string")


def percent_1dp(p: Column) -> Column:
    return format_fixed(p * F.lit(100.0), 1)


def rule_text(rule: Column, ps: Column, pu: Column, t: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Plain-language reason for the decision, with value and threshold as percents."""
    u_thr = format_fixed(F.lit(t.urgent * 100.0), 0)
    s_thr = format_fixed(F.lit(t.suggested * 100.0), 0)
    c_thr = format_fixed(F.lit(t.cumulated * 100.0), 0)
    return (
        F.when(
            rule == 1,
            F.concat(F.lit("Urgent probability threshold reached ("), percent_1dp(pu), F.lit("% >= "), u_thr, F.lit("%)")),
        )
        .when(
            rule == 2,
            F.concat(F.lit("Suggested maintenance threshold reached ("), percent_1dp(ps), F.lit("% >= "), s_thr, F.lit("%)")),
        )
        .when(
            rule == 3,
            F.concat(
                F.lit("Cumulated abnormal risk ("),
                format_fixed((ps + pu) * F.lit(100.0), 1),
                F.lit("% >= "),
                c_thr,
                F.lit("%) while the most probable class is normal"),
            ),
        )
        .when(rule == 4, F.lit("All probabilistic thresholds under control"))
    )


def cumulated_risk_pct(ps: Column, pu: Column) -> Column:
    """(suggested + urgent) * 100, correctly rounded to 2 decimals."""
    return round_half_even((ps + pu) * F.lit(100.0), 2)


def round4(p: Column) -> Column:
    return round_half_even(p, 4)


def decide(
    pn: Column, ps: Column, pu: Column, t: Thresholds = DEFAULT_THRESHOLDS, rounded: bool = True
) -> dict[str, Column]:
    """All decision columns for one triple; decision fields are null when it is invalid.

    The probabilities are shown with 4 decimals unless ``rounded`` is off; a rounded triple
    may not sum to 1.
    """
    shown = round4 if rounded else (lambda p: p)
    error = probability_error(pn, ps, pu, t)
    ok = error.isNull()
    rule = F.when(ok, rule_id(ps, pu, t))
    label = label_of_rule(rule)
    return {
        "error": error,
        "rule_id": rule,
        "predicted_label": label,
        "status": status_of_label(label),
        "icon": icon_of_label(label),
        "rule_text": F.when(ok, rule_text(rule, ps, pu, t)),
        "cumulated_risk_pct": F.when(ok, cumulated_risk_pct(ps, pu)),
        "prob_normal": F.when(ok, shown(pn)),
        "prob_maintenance_suggested": F.when(ok, shown(ps)),
        "prob_urgent": F.when(ok, shown(pu)),
    }
