"""Results do not depend on how busy turbines are split; the rows are made up for the test."""

import random
import tempfile
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from windfleet.operators import alerts, asof, store
from windfleet.operators.skew import exact_quantiles
from windfleet.plans import runs
from windfleet.streaming.online import Changelog

DAY = datetime(2024, 1, 1, tzinfo=timezone.utc)


def test_busy_turbines_are_dealt_into_parts(spark, odd_dir):
    requests = runs.table(spark, odd_dir, "entity_requests")
    online = runs.online_state(spark, odd_dir).select(F.col("Turbine_ID").alias("_k"), F.col("Wind_Speed_mps").alias("wind"))
    columns = ["request_id", "Turbine_ID", "wind"]
    plain, split = (store.meet(requests, online, "left", n).select(columns) for n in (10**9, 3))
    assert split.count() == requests.count() and split.exceptAll(plain).count() == 0
    assert store.meet(requests, online, "left", 3).where("_parts > 5").select("_part").distinct().count() > 5
    unknown = [store.meet(requests, online, "left_anti", n).select("request_id") for n in (10**9, 3)]
    assert unknown[0].count() == unknown[1].count() > 0 and unknown[0].exceptAll(unknown[1]).count() == 0


def test_alerts_cross_slices_of_time(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        urgent = rng.choice([0.0, 0.0, 0.1, 0.3]) if i % 700 < 350 else rng.choice([0.3, 0.5])
        at = DAY + timedelta(minutes=rng.randint(0, 20_000))
        rows.append((i, at, rng.choice([1, 1, 1, 2, None]), 1 - urgent, 0.0, urgent if i % 50 else 2.0))
    rows += [(10_000 + i, DAY + timedelta(days=30 + i), 3, 0.5, 0.5, 0.0) for i in range(40)]  # one long alert
    scores = spark.createDataFrame(rows, "score_id long, scored_at timestamp, Turbine_ID long, prob_normal double, prob_suggested double, prob_urgent double")
    whole, fine = (alerts.alert_episodes(scores, hours) for hours in (10**6, 1))
    assert whole.count() == fine.count() > 100 and whole.exceptAll(fine).count() == 0
    last = fine.where("Turbine_ID = 3").first()
    assert (last.diagnoses, last.ended_at, last.first_score_id) == (40, None, 10_000)


@pytest.mark.parametrize("slices", [2, 7, 200])
def test_exact_quantiles_with_ties(spark, slices):
    rng = random.Random(4)
    values = {"a": [rng.choice([1.0, 1.0, 2.0, 3.5]) for _ in range(500)], "b": [rng.gauss(0, 1) for _ in range(497)] + [None, float("nan"), 9.0]}
    got = exact_quantiles(spark.createDataFrame(list(zip(values["a"], values["b"], [None] * 500, strict=True)), "a double, b double, c double"), ["a", "b", "c"], slices=slices)
    for name, column in values.items():
        present = sorted(v for v in column if v is not None and v == v)
        assert got[name] == [next(v for i, v in enumerate(present) if (i + 1) * 10 >= k * len(present)) for k in range(1, 10)]
    assert got["c"] == []


def test_lifetimes_under_a_day_and_narrow_slices(spark, odd_dir):
    requests, history = (runs.table(spark, odd_dir, t) for t in ("entity_requests", "feature_history"))
    usual = asof.point_in_time_join(requests, history)
    narrow = asof.point_in_time_join(requests, history, bucket=asof.slice_width(requests, history, "requested_at", most=10))
    assert asof.slice_width(requests, history, "requested_at", most=10) < asof.WEEK
    assert usual.exceptAll(narrow).count() == 0 and narrow.count() == usual.count()
    short = asof.point_in_time_join(requests, history, ttl=timedelta(hours=6))
    age = (F.unix_micros("requested_at") - F.unix_micros("feature_timestamp")) / 1e6
    assert short.where("feature_timestamp is not null").count() == usual.where(age <= 6 * 3600).count() > 0


def test_merged_changes_give_the_same_view(spark):
    logs = [Changelog(spark, tempfile.mkdtemp(), key="k", merge_every=n) for n in (3, 1000)]
    rng = random.Random(1)
    for batch in range(11):
        changes = spark.createDataFrame([(k, batch) for k in rng.sample(range(9), 3)], "k long, v long")
        for log in logs:
            log.write(changes, batch)
            if batch == 7:
                log.write(changes, batch)  # again, as after a restart
    views = [{r.k: r.v for r in log.current().collect()} for log in logs]
    assert views[0] == views[1] and len(logs[0]._bases()) <= 2
    assert {r.k: r.v for r in Changelog(spark, logs[0].root, key="k").current().collect()} == views[0]
