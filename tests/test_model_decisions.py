"""Reports on a model's decisions against counting by hand, on random scores made up for the test."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from windfleet.functions.decision import Thresholds
from windfleet.operators.model_decisions import decision_backtest, risk_history, threshold_sweep

SCHEMA = "Turbine_ID long, timestamp timestamp_ntz, Maintenance_Label int, prob_normal double, prob_suggested double, prob_urgent double"


def _scores(n: int) -> list[tuple]:
    rng = random.Random(5)
    rows = []
    for i in range(n):
        # Multiples of 5 percent put many chances exactly on a threshold.
        urgent, suggested = rng.choice([(rng.randrange(9) / 20, rng.randrange(9) / 20), (rng.random() / 2, rng.random() / 2)])
        rows.append((i % 3, datetime(2024, 1, 1) + timedelta(hours=i), rng.randrange(3), 1 - suggested - urgent, suggested, urgent))
    return rows


def _label(suggested: float, urgent: float, t: Thresholds = Thresholds()) -> int:
    if urgent >= t.urgent:
        return 2
    return int(suggested >= t.suggested or suggested + urgent >= t.cumulated)


def test_backtest_counts_both_deciders(spark):
    rows = _scores(300)
    cascade = Counter((r[2], _label(r[4], r[5])) for r in rows)
    probable = Counter((r[2], max(range(3), key=lambda k: r[3 + k])) for r in rows)
    found = {(r.decider, r.true_label): r for r in decision_backtest(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == 6
    for name, expected in (("cascade", cascade), ("most_probable", probable)):
        for true in range(3):
            row = found[name, true]
            assert [row.predicted_0, row.predicted_1, row.predicted_2] == [expected[true, k] for k in range(3)]
            assert row.row_count == sum(r[2] == true for r in rows)
    empty = decision_backtest(spark.createDataFrame([], SCHEMA)).collect()
    assert len(empty) == 6 and not any(r.row_count or r.predicted_0 for r in empty)


def test_sweep_counts_every_setting(spark):
    rows, percents = _scores(300), [10, 20, 25, 35, 60]
    found = threshold_sweep(spark.createDataFrame(rows, SCHEMA), percents).collect()
    assert len({(r.urgent_pct, r.suggested_pct, r.cumulated_pct) for r in found}) == len(found) == 125
    for r in found:
        t = Thresholds(r.urgent_pct / 100, r.suggested_pct / 100, r.cumulated_pct / 100)
        labels = [(true, _label(suggested, urgent, t)) for _, _, true, _, suggested, urgent in rows]
        assert r.missed_faults == sum(true > 0 and label == 0 for true, label in labels)
        assert r.missed_urgent == sum(true == 2 and label < 2 for true, label in labels)
        assert r.false_alarms == sum(true == 0 and label > 0 for true, label in labels)
    empty = threshold_sweep(spark.createDataFrame([], SCHEMA), percents).collect()
    assert len(empty) == 125 and not any(r.missed_faults or r.false_alarms for r in empty)


def test_risk_history_has_a_row_per_turbine_and_day(spark):
    rows = _scores(200)
    found = risk_history(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len({(r[0], r[1].date()) for r in rows})
    for day in found:
        own = [r for r in rows if (r[0], r[1].date()) == (day.Turbine_ID, day.day)]
        labels, risks = [_label(r[4], r[5]) for r in own], [100 * (r[4] + r[5]) for r in own]
        assert (day.readings, day.suggested, day.urgent) == (len(own), labels.count(1), labels.count(2))
        assert (day.mean_risk_pct, day.peak_risk_pct) == pytest.approx((sum(risks) / len(own), max(risks)))
