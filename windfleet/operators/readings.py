"""Validation of submitted what-if readings (JSON bodies).

A body must be a JSON object; the eight sensors are taken by exact, case-sensitive name.
A sensor passes when it is a JSON number, or a string holding exactly a decimal number,
inside its inclusive range. The parse is one ``from_json`` per row, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.schema import SENSOR_RANGES, SENSORS

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BODY_SCHEMA = "array<struct<" + ", ".join(f"`{s}`: string" for s in SENSORS) + ">>"


def sensor_violation(raw: Column, name: str) -> tuple[Column, Column]:
    """(value, violated) for one sensor's raw JSON text."""
    _, lo, hi = SENSOR_RANGES[name]
    numeric = raw.isNotNull() & raw.rlike(_DECIMAL_TEXT)
    value = F.when(numeric, raw.try_cast("double"))
    ok = numeric & ~F.isnan(value) & value.between(F.lit(lo), F.lit(hi))
    return F.when(ok, value), ~F.coalesce(ok, F.lit(False))


def validate_readings(submitted: DataFrame, body_col: str = "body", id_col: str = "request_id") -> DataFrame:
    """Per submitted body: valid flag, violations (sensor order, or ['body']), and the sensors."""
    # As the only item of a list, a body with anything before or after its object doesn't parse.
    listed = F.concat(F.lit("["), F.col(body_col), F.lit("]"))
    parsed = F.from_json(listed, _BODY_SCHEMA, {"allowSingleQuotes": "false"})
    # What could follow the object inside a list can't follow it inside an object, and the other way round.
    named = F.concat(F.lit('{"body":'), F.col(body_col), F.lit("}"))
    whole = F.from_json(named, "body string, broken string", {"columnNameOfCorruptRecord": "broken", "allowSingleQuotes": "false"})
    bare = F.btrim(F.col(body_col), F.lit(" \t\r\n"))
    one = bare.startswith("{") & bare.endswith("}") & (F.size(parsed) == 1) & whole["broken"].isNull()
    staged = submitted.select(F.col(id_col), F.when(one, F.get(parsed, 0)).alias("_p"))
    is_object = F.col("_p").isNotNull()
    values, flags = {}, []
    for s in SENSORS:
        v, bad = sensor_violation(F.col(f"_p.`{s}`"), s)
        values[s] = v
        flags.append(F.when(bad, F.lit(s)))
    sensor_violations = F.filter(F.array(*flags), lambda x: x.isNotNull())
    violations = F.when(is_object, sensor_violations).otherwise(F.array(F.lit("body")))
    out = staged.select(F.col(id_col), violations.alias("violations"), is_object.alias("_obj"), *[values[s].alias(s) for s in SENSORS])
    valid = F.size("violations") == 0
    return out.select(
        F.col(id_col),
        valid.alias("valid"),
        F.col("violations"),
        *[F.when(F.col("_obj"), F.col(s)).alias(s) for s in SENSORS],
    )


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Route validated rows into (accepted, rejected)."""
    return checked.where(F.col("valid")), checked.where(~F.col("valid"))
