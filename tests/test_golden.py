"""Golden cases and edge cases on small rows built here."""

import math
from datetime import datetime, timedelta
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from pyspark.sql import functions as F

from windfleet.functions.features import SERVING, TRAINING, add_features
from windfleet.functions.numeric import format_fixed, python_float_texts, round_half_even
from windfleet.operators import evaluation, latest, store
from windfleet.operators.asof import point_in_time_join
from windfleet.operators.events import decode_events, decode_rejects, encode_events, parse_wire_time
from windfleet.operators.readings import validate_readings
from windfleet.schema import DERIVED, SENSORS

NOMINAL = (20.0, 10.0, 1500.0, 70.0, 65.0, 2.5, 20.0, 50.0)
STOPPED = (0.0, 3.0, 0.0, 25.0, 25.0, 0.1, 18.0, 60.0)


def readings(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{s} double" for s in SENSORS))


@pytest.mark.parametrize(
    "profile,values,expected",
    [
        (SERVING, NOMINAL, (5, 74.9999625, 50, 0.12499994, 10)),
        (TRAINING, NOMINAL, (5, 74.9962502, 135, 0.12499375, 35)),
        (SERVING, STOPPED, (0, 0, 7, 10000, 10.8)),
        (TRAINING, STOPPED, (0, 0, 50, 100, 15)),
    ],
)
def test_feature_profiles(spark, profile, values, expected):
    row = add_features(readings(spark, [values]), profile).select(*DERIVED).first()
    for got, want in zip(row, expected):
        assert got == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_zero_divisor_gives_null(spark):
    values = (-1e-5, 3.0, 5.0, 25.0, 25.0, 0.1, 18.0, 60.0)
    row = add_features(readings(spark, [values]), SERVING).first()
    assert row.Power_Efficiency is None and row.Vibration_per_RPM is None


SCORES = [
    (1, 0.90, 0.06, 0.04, 4, 0, 10.0),
    (2, 0.75, 0.04, 0.21, 1, 2, 25.0),
    (3, 0.70, 0.26, 0.04, 2, 1, 30.0),
    (4, 0.6026, 0.2156, 0.1818, 3, 1, 39.74),
    (5, 0.50, 0.28, 0.22, 1, 2, 50.0),
    (6, 0.80, 0.0, 0.20, 1, 2, 20.0),
    (7, 0.75, 0.25, 0.0, 2, 1, 25.0),
    (8, 0.65, 0.18, 0.17, 3, 1, 35.0),
]


def score_frame(spark, rows):
    return spark.createDataFrame(rows, "score_id long, prob_normal double, prob_suggested double, prob_urgent double")


def test_exact_rounding_matches_decimal(spark):
    values = [0.155, 0.145, 0.125, 0.375, 2.5, -2.5, 39.745, 5e-5, 1.005, 99.995] + [k / 1000 for k in range(-3000, 3000, 7)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    rows = df.select("x", round_half_even(F.col("x"), 2).alias("r"), format_fixed(F.col("x"), 1).alias("t")).collect()
    for r in rows:
        want = float(Decimal(r.x).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN))
        assert r.r == want, r
        assert r.t == f"{r.x:.1f}" or (r.t, f"{r.x:.1f}") == ("0.0", "-0.0")


def test_python_float_text(spark):
    values = [1500.0, 22.0, 1e-05, 0.0001, 1e16, 2.5e16, 123.456, -0.0, 0.1, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.x for r in python_float_texts(df, ["x"]).collect()]
    assert got == ["1500.0", "22.0", "1e-05", "0.0001", "1e+16", "2.5e+16", "123.456", "-0.0", "0.1", "nan", None]


WIRE = "event_id long, received_at timestamp, timestamp string, Turbine_ID string, " + ", ".join(
    f"{s} string" for s in SENSORS
) + ", source string, extra string"


def wire_rows(spark, rows):
    return spark.createDataFrame(rows, WIRE)


def test_wire_time_parsing(spark):
    cases = {
        "2024-01-01T02:00:00.123456789+02:00": datetime(2024, 1, 1, 0, 0, 0, 123456),
        "2024-01-01T00:00:00+00:00": datetime(2024, 1, 1),
        " 2024-01-01 00:00:00.5Z ": datetime(2024, 1, 1, 0, 0, 0, 500000),
        "2024-01-01T18:12:14-05:00": datetime(2024, 1, 1, 23, 12, 14),
        "2024-02-30T00:00:00Z": None,
        "2024-01-01T00:00:00": None,
        "1704067200": None,
        "": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: r.p for r in df.select("t", parse_wire_time(F.col("t")).alias("p")).collect()}
    assert got == cases


def test_decode_split_is_a_partition(spark):
    ok = ["1.5"] * 8
    # Made-up wire messages: good ones, a junk key, a decimal comma, a missing time.
    rows = [
        (1, datetime(2024, 1, 1), "2024-01-01T00:00:00Z", "7", *ok, "gw", None),
        (1, datetime(2024, 1, 1), "2024-01-01T00:00:00Z", "7", *ok, "gw", None),
        (2, datetime(2024, 1, 1), "2024-01-01T00:00:00Z", "WT-7", *ok, "gw", None),
        (3, datetime(2024, 1, 1), "2024-01-01T00:00:00Z", "17.0", "2,0", *ok[1:], "gw", None),
        (4, datetime(2024, 1, 1), None, " 8 ", "NaN", "", None, *ok[3:], "gw", "x" * 5000),
        (5, datetime(2024, 1, 1), "2024-01-01T00:00:00Z", "9", "１２", *ok[1:], "gw", None),
    ]
    w = wire_rows(spark, rows)
    good = decode_events(w).collect()
    bad = {r.event_id: r.bad_fields for r in decode_rejects(w).collect()}
    assert sorted(r.seq for r in good) == [1, 1]
    assert bad == {2: ["Turbine_ID"], 3: ["Turbine_ID", "Rotor_Speed_RPM"], 4: ["timestamp"], 5: ["Rotor_Speed_RPM"]}
    with pytest.raises(Exception):
        decode_events(w, strict=True).collect()


def test_encode_then_decode_round_trips(spark):
    rows = [(i + 1, 1 if i % 2 == 0 else 2, *(v * (i + 1) / 7 for v in NOMINAL)) for i in range(40)]
    rows.append((41, 1, None, 1e-05, 0.0, -3.25, 1e16, 0.1, -30.0, 100.0))
    df = spark.createDataFrame(rows, "position long, Turbine_ID long, " + ", ".join(f"{s} double" for s in SENSORS))
    enc = encode_events(df)
    first = enc.where("position = 1").first()
    assert first.timestamp == "2024-06-01T00:00:00+00:00"
    assert enc.where("position = 2").first().timestamp == "2024-06-01T00:00:00.020000+00:00"
    assert enc.where("position = 41").first().Rotor_Speed_RPM == "nan"
    wire = enc.select(
        F.col("position").alias("event_id"), F.current_timestamp().alias("received_at"), "timestamp", "Turbine_ID",
        *SENSORS, F.lit("test").alias("source"), F.lit(None).cast("string").alias("extra"),
    )
    back = {r.seq: r for r in decode_events(wire).collect()}
    orig = {r.position: r for r in df.collect()}
    assert len(back) == len(orig)
    for k, r in orig.items():
        b = back[k]
        assert b.timestamp == datetime(2024, 6, 1) + timedelta(milliseconds=20 * (k - 1))
        for s in SENSORS:
            assert (getattr(b, s) is None and getattr(r, s) is None) or getattr(b, s) == getattr(r, s)


def test_validate_readings_cases(spark):
    # Made-up technician submissions: valid, out of range, text, NaN, bounds, lower-case keys, truncated.
    def body(values, **extra):
        parts = [f'"{s}": {v}' for s, v in zip(SENSORS, values)] + [f'"{k}": "{v}"' for k, v in extra.items()]
        return "{" + ", ".join(parts) + "}"

    valid = (18.5, 11.2, 1650, 72, 67.5, 2.8, 16, 65)
    rows = [
        (1, body(valid)),
        (2, body((-5, 10, 1000, 60, 55, 2, 20, 50))),
        (3, body((20, 85, 1000, 60, 55, 2, 20, 50))),
        (4, body((0, 0, 0, 0, 0, 0, -30, 0))),
        (5, body((50, 40, 3000, 150, 150, 20, 60, 100), technician="tech-1")),
        (6, body(valid).replace("18.5", "NaN")),
        (7, body(valid).replace("18.5", '"18.5"')),
        (8, body(valid).replace("18.5", '"n/a"')),
        (9, body(valid).replace("Rotor_Speed_RPM", "rotor_speed_rpm")),
        (10, body(valid)[:40]),
        (14, body(valid) + '],[{"a":1}'),
        (15, body(valid) + "] {}"),
        (16, body(valid) + ',"x":{"a":1}'),
        (11, None),
        (12, "[1, 2]"),
    ]
    df = spark.createDataFrame(rows, "request_id long, body string")
    got = {r.request_id: r for r in validate_readings(df).collect()}
    assert got[1].valid and got[1].Rotor_Speed_RPM == 18.5
    assert got[2].violations == ["Rotor_Speed_RPM"] and got[2].Rotor_Speed_RPM is None
    assert got[3].violations == ["Wind_Speed_mps"]
    assert got[4].valid and got[5].valid
    assert got[6].violations == ["Rotor_Speed_RPM"]
    assert got[7].valid and got[7].Rotor_Speed_RPM == 18.5
    assert got[8].violations == ["Rotor_Speed_RPM"]
    assert got[9].violations == ["Rotor_Speed_RPM"]
    for rid in (10, 11, 12, 14, 15, 16):
        assert got[rid].violations == ["body"] and not got[rid].valid


TEL = "seq long, timestamp timestamp_ntz, Turbine_ID long, " + ", ".join(f"{s} double" for s in SENSORS)


def test_latest_values_semantics(spark):
    t0 = datetime(2024, 1, 1)
    base = [1.0] * 8
    rows = [
        (1, t0, 7, *base),
        (2, t0 + timedelta(hours=1), 7, None, *base[1:]),
        (3, t0 + timedelta(hours=1), 7, float("nan"), 5.0, *base[2:]),
        (4, t0 - timedelta(days=3), 7, 9.0, *base[1:]),
        (4, t0 - timedelta(days=3), 7, 9.0, *base[1:]),
        (5, None, 7, 11.0, *base[1:]),
        (6, t0, None, 2.0, *base[1:]),
    ]
    df = spark.createDataFrame(rows, TEL)
    ev = latest.latest_per_entity(df).collect()
    assert len(ev) == 1
    r = ev[0]
    assert (r.timestamp, r.seq) == (t0 + timedelta(hours=1), 3)
    assert r.Rotor_Speed_RPM == 1.0 and r.Wind_Speed_mps == 5.0
    arr = latest.latest_per_entity(df, order="arrival").collect()[0]
    assert arr.last_seq == 5 and arr.timestamp is None and arr.Rotor_Speed_RPM == 11.0
    whole = latest.latest_row_per_entity(df).collect()[0]
    assert whole.seq == 3 and math.isnan(whole.Rotor_Speed_RPM)


def test_point_in_time_edges(spark):
    t0 = datetime(2024, 3, 1, 12)
    hist = spark.createDataFrame(
        [(5, t0, t0 + timedelta(days=60), *([1.0] * 13)), (5, t0, t0 + timedelta(days=61), *([2.0] * 13)),
         (6, t0 - timedelta(days=800), t0, *([3.0] * 13))],
        "Turbine_ID long, timestamp timestamp, created_timestamp timestamp, "
        + ", ".join(f"{c} double" for c in SENSORS + DERIVED),
    )
    reqs = spark.createDataFrame(
        [(1, t0, 5), (2, t0 - timedelta(microseconds=1), 5), (3, t0 + timedelta(days=730), 5),
         (4, t0 + timedelta(days=731), 5), (5, t0, 6), (6, t0, None), (7, t0, 99)],
        "request_id long, requested_at timestamp, Turbine_ID long",
    )
    got = {r.request_id: r for r in point_in_time_join(reqs, hist, bucket=timedelta(days=3)).collect()}
    assert got[1].Rotor_Speed_RPM == 2.0 and got[3].Rotor_Speed_RPM == 2.0
    for rid in (2, 4, 5, 6, 7):
        assert got[rid].feature_timestamp is None


def test_confusion_grid_is_full(spark):
    pred = spark.createDataFrame([(0, 0), (0, 0), (1, 0)], "label int, predicted_label int")
    cm = evaluation.confusion_matrix(pred)
    assert cm.count() == 9
    report = {r.row_name: r for r in evaluation.classification_report(cm).collect()}
    assert report["Label 2 (Immediate Maintenance Required)"].precision == 0.0
    assert report["accuracy"].support == 3


def test_feature_view(spark):
    view = store.TURBINE_FEATURES
    assert view.resolve(["turbine_features:Thermal_Stress"]) == ["Thermal_Stress"]
    with pytest.raises(KeyError):
        view.resolve(["turbine_features:thermal_stress"])
    with pytest.raises(KeyError):
        view.resolve(["other:Thermal_Stress"])
    assert view.describe(spark).count() == 13
