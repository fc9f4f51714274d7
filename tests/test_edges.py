"""Inputs that once slipped through: odd line ends, near-JSON bodies, late offsets, failed writes."""

import os
import tempfile

from pyspark.sql import functions as F

from windfleet.operators.events import decode_events, decode_rejects, decode_rejects_summary
from windfleet.operators.readings import validate_readings
from windfleet.schema import SENSORS, WIRE_SCHEMA
from windfleet.streaming.online import Changelog


def _wire(spark, messages):
    rows = []
    for event_id, sensor in messages:
        row = dict.fromkeys(SENSORS, "1.5") | {SENSORS[0]: sensor, "timestamp": "2024-01-02T03:04:05Z", "Turbine_ID": "7"}
        rows.append((event_id, None, *[row[f.name] for f in WIRE_SCHEMA.fields[2:12]], "gate", None))
    return spark.createDataFrame(rows, WIRE_SCHEMA).withColumn("received_at", F.lit("2024-01-02 00:00:00").cast("timestamp"))


def test_odd_line_ends_are_rejected(spark):
    wire = _wire(spark, [(1, "1.5"), (2, "1.5 "), (3, "1.5\x85"), (4, " 2 \n")])
    assert sorted(r.seq for r in decode_events(wire).collect()) == [1, 4]
    assert sorted(r.event_id for r in decode_rejects(wire).collect()) == [2, 3]
    summary = decode_rejects_summary(wire.union(wire)).collect()
    assert [(r.source, r.field, r.rejects, r.messages) for r in summary] == [("gate", SENSORS[0], 2, 4)]


def test_only_one_json_object_is_a_body(spark):
    # Made-up bodies, most of them no JSON object.
    bodies = ['{"a": 1} x', '{"a": 1}{"b": 2}', '{"a": 1},{"b": 2}', "{'a': 1}", "", None, "[]", '{"a":', '{"a": 1}]', "{}"]
    checked = validate_readings(spark.createDataFrame(list(enumerate(bodies)), "request_id long, body string")).collect()
    assert [r.request_id for r in checked if r.violations != ["body"]] == [9]


def test_a_failed_online_write_is_tried_again(spark, monkeypatch):
    log = Changelog(spark, os.path.join(tempfile.mkdtemp(), "store"), key="k")
    write, calls = log.write, []

    def once_broken(changes, batch_id):
        calls.append(batch_id)
        if len(calls) == 1:
            raise OSError("unreachable")
        write(changes, batch_id)

    monkeypatch.setattr(log, "write", once_broken)
    log.write_with_retries(spark.range(3).withColumnRenamed("id", "k"), 0, wait_s=0)
    assert calls == [0, 0] and log.current().count() == 3
