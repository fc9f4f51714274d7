"""The stored online state over several loads, and lookups by feature reference."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from windfleet.operators.store import online_lookup
from windfleet.schema import FEATURE_HISTORY_SCHEMA, FEATURES
from windfleet.sources.online_store import OnlineStore


def _rows(spark, *rows):
    """Feature rows made up for the test: (turbine, day of the reading, day written, value)."""
    day = lambda d: datetime(2024, 1, d, tzinfo=timezone.utc)
    return spark.createDataFrame([(k, day(t), day(w), *[v] * len(FEATURES)) for k, t, w, v in rows], FEATURE_HISTORY_SCHEMA)


def _state(store):
    return {r.Turbine_ID: r.Rotor_Speed_RPM for r in store.rows().collect()}


def test_loads_never_go_back_and_expired_turbines_leave(spark):
    root = tempfile.mkdtemp()
    store = OnlineStore(spark, root)
    assert _state(store) == {}
    store.load(_rows(spark, (1, 5, 5, 1.0), (2, 5, 20, 2.0)))
    before = store.rows()
    again = OnlineStore(spark, root)
    again.load(_rows(spark, (1, 4, 21, 9.0), (2, 6, 6, 3.0), (3, 1, 25, None), (None, 9, 9, 9.0)))
    assert _state(again) == _state(store) == {1: 1.0, 2: 3.0, 3: None}
    assert before.count() == 2
    again.drop_expired(datetime(2024, 2, 5))
    assert _state(again) == {3: None}
    again.load(_rows(spark, (4, 1, 28, 4.0)))
    again.drop_expired(datetime(2024, 2, 5))
    assert _state(again) == {3: None, 4: 4.0}


def test_lookup_by_feature_reference(spark):
    online = _rows(spark, (1, 5, 5, 1.0))
    requests = spark.createDataFrame([(1, 1), (2, None)], "request_id long, Turbine_ID long")
    found = online_lookup(requests, online, ["turbine_features:Wind_Speed_mps"])
    assert found.columns == ["request_id", "Turbine_ID", "feature_timestamp", "Wind_Speed_mps"]
    assert found.where(F.col("Wind_Speed_mps") == 1.0).count() == 1
    with pytest.raises(KeyError):
        online_lookup(requests, online, ["turbine_features:Colour"])
