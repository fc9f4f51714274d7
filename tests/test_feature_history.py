"""The feature history after several runs over telemetry."""

import tempfile

import pytest
from pyspark.sql import functions as F

from windfleet.plans import runs
from windfleet.schema import CREATED_TIME, FEATURE_HISTORY_SCHEMA, TELEMETRY_SCHEMA
from windfleet.streaming.history import FEATURE_HISTORY_SQL, FeatureHistory

from .oracle import compare, duck


@pytest.mark.parametrize("which,count", [("sf001", 4), ("odd_dir", 3)])
def test_history_matches_reference_sql(spark, request, which, count):
    data_dir = request.getfixturevalue(which)
    history = runs.history_from_telemetry(spark, data_dir, count)
    assert history.schema == FEATURE_HISTORY_SCHEMA
    assert history.select(F.count_distinct(CREATED_TIME), F.count_if(F.col(CREATED_TIME).isNull())).first()[:] == (count, 0)
    compare(history.drop(CREATED_TIME), duck(data_dir, FEATURE_HISTORY_SQL), ["Turbine_ID", "timestamp"])


def test_runs_take_only_new_readings_and_corrections_stand(spark):
    def telemetry(*rows):
        """Readings made up for the test: (seq, minute, turbine, rotor speed)."""
        values = [(seq, f"2024-01-01 00:{minute:02}:00.25", turbine, speed) for seq, minute, turbine, speed in rows]
        short = spark.createDataFrame(values, "seq long, timestamp string, Turbine_ID long, Rotor_Speed_RPM double")
        return short.select(*[(F.col(f.name) if f.name in short.columns else F.lit(2.0)).cast(f.dataType).alias(f.name) for f in TELEMETRY_SCHEMA])

    history = FeatureHistory(spark, tempfile.mkdtemp(), merge_every=2)
    state = lambda: {(r.Turbine_ID, r.minute): r.Rotor_Speed_RPM for r in history.rows().withColumn("minute", F.minute("timestamp")).collect()}
    assert state() == {} and not history.take(telemetry())
    arrived = [(1, 5, 1, 1.0), (2, 5, 1, None), (2, 5, 1, None), (3, 6, None, 3.0)]
    assert history.take(telemetry(*arrived)) and state() == {(1, 5): None}
    assert not history.take(telemetry(*arrived[:2]))
    before = history.rows().collect()
    for seq, minute in ((4, 1), (5, 5), (6, 7), (7, 5)):
        arrived.append((seq, minute, 1, float(seq)))
        assert history.take(telemetry(*arrived))
    assert state() == {(1, 1): 4.0, (1, 5): 7.0, (1, 7): 6.0}
    assert before[0].timestamp.microsecond == 250_000
    assert not history.take(telemetry(*arrived))
