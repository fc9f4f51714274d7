"""Wire messages: decoding raw string events into typed telemetry, and encoding back.

Decoding is a single projection of regular-expression checks and casts: no UDF, so it
runs inside whole-stage codegen at scan speed. Every wire row lands in exactly one of
``decode_events`` (all fields decode) and ``decode_rejects`` (named failing fields).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windfleet.functions.numeric import python_float_texts
from windfleet.schema import EVENT_TIME, KEY, SENSORS, TELEMETRY_COLUMNS, WIRE_FIELDS, require_columns

_SPACES = " \t\n\r\x0b\f"
_TIME_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})"
    r"(\.([0-9]{1,9}))?(Z|([+-])([0-9]{2}):([0-9]{2}))\z"
)
_KEY_RE = r"^[+-]?[0-9]+\z"
_NUMBER_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def ascii_trim(c: Column) -> Column:
    """Strip ASCII white space from both ends."""
    return F.btrim(c, F.lit(_SPACES))


def _time_from_trimmed(s: Column) -> Column:
    """Trimmed ISO-8601 text -> UTC TIMESTAMP_NTZ (µs), or null when malformed or invalid.

    One regular-expression test checks the shape; the fields then sit at fixed offsets
    (date 1-10, time 12-19, zone at the end), so they are sliced, not matched again.
    """
    shaped = s.rlike(_TIME_RE)
    n = F.length(s)
    zulu = s.endswith("Z")
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    frac = F.substring(s, 21, 9).substr(F.lit(1), n - 20 - zone_len)
    zone = s.substr(n - 5, F.lit(6))
    year, month, day = (F.substring(s, 1, 4).try_cast("int"), F.substring(s, 6, 2).try_cast("int"),
                        F.substring(s, 9, 2).try_cast("int"))
    hour, minute, second = (F.substring(s, 12, 2).try_cast("int"), F.substring(s, 15, 2).try_cast("int"),
                            F.substring(s, 18, 2).try_cast("int"))
    micros = F.rpad(F.substring(frac, 1, 6), 6, "0").try_cast("int")
    zone_h, zone_m = zone.substr(2, 2).try_cast("int"), zone.substr(5, 2).try_cast("int")
    zone_sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    zone_ok = zulu | ((zone_h <= 23) & (zone_m <= 59))
    fields_ok = (year >= 1) & (hour <= 23) & (minute <= 59) & (second <= 59) & zone_ok
    seconds = second.cast("decimal(16,6)") + micros.cast("decimal(16,6)") / F.lit(1_000_000)
    local = F.try_make_timestamp_ntz(year, month, day, hour, minute, seconds)
    offset_min = F.when(zulu, F.lit(0)).otherwise(zone_sign * (zone_h * 60 + zone_m))
    utc = local - F.make_dt_interval(F.lit(0), F.lit(0), offset_min, F.lit(0))
    return F.when(shaped & fields_ok, utc)


def parse_wire_time(raw: Column) -> Column:
    """ISO-8601 text with a required zone -> UTC wall-clock TIMESTAMP_NTZ, truncated to µs; else null."""
    return _time_from_trimmed(ascii_trim(raw))


def parse_wire_key(raw: Column) -> Column:
    """Decimal integer text within 64 bits -> BIGINT; else null."""
    s = ascii_trim(raw)
    return F.when(s.rlike(_KEY_RE), s.try_cast("bigint"))


def wire_sensor_is_missing(raw: Column) -> Column:
    s = ascii_trim(raw)
    return raw.isNull() | (s == "") | (F.lower(s) == "nan")


def parse_wire_sensor(raw: Column) -> Column:
    """ASCII decimal text -> DOUBLE; missing markers and anything else -> null."""
    s = ascii_trim(raw)
    return F.when(s.rlike(_NUMBER_RE), s.try_cast("double"))


def _parsed(wire: DataFrame, keep: list[str]) -> DataFrame:
    """Each wire field trimmed and parsed once: typed value plus a failure flag per field.

    Staged over projections so every regular expression runs once per field.
    """
    trimmed = wire.select(*keep, *[ascii_trim(F.col(f)).alias(f"_s_{i}") for i, f in enumerate(WIRE_FIELDS)])
    typed = []
    fails = []
    nbad = F.lit(0)
    for i, f in enumerate(WIRE_FIELDS):
        s = F.col(f"_s_{i}")
        if f == EVENT_TIME:
            v = _time_from_trimmed(s)
            bad = v.isNull()
        elif f == KEY:
            v = F.when(s.rlike(_KEY_RE), s.try_cast("bigint"))
            bad = v.isNull()
        else:
            numeric = s.rlike(_NUMBER_RE)
            v = F.when(numeric, s.try_cast("double"))
            missing = s.isNull() | (s == "") | (F.lower(s) == "nan")
            bad = ~missing & ~numeric
        typed.append(v.alias(f))
        fails.append(F.when(bad, F.lit(f)))
        nbad = nbad + bad.cast("int")
    # Plain (non-lambda) expressions, so the whole decode stays inside generated code.
    names = F.concat_ws(",", *fails)
    return trimmed.select(*keep, *typed, nbad.alias("_nbad"), names.alias("_bad_names"))


def parse_wire(wire: DataFrame) -> DataFrame:
    """Every wire row parsed once: typed fields, failure count and failing names, raw JSON.

    ``decoded_rows`` and ``rejected_rows`` split its result; a job that needs both
    (stream ingestion) persists it so the messages are parsed only once.
    """
    require_columns(wire.columns, ["event_id", "received_at"] + WIRE_FIELDS, "wire events")
    raw = F.to_json(F.struct(*[F.col(f) for f in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    staged = wire.select("event_id", "received_at", raw.alias("raw"), *WIRE_FIELDS)
    return _parsed(staged, ["event_id", "received_at", "raw"])


def decoded_rows(parsed: DataFrame, strict: bool = False) -> DataFrame:
    """The typed telemetry rows of a parsed wire batch whose fields all decode."""
    return _keep_decoded(parsed, strict)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """The rejects of a parsed wire batch: event_id, received_at, bad_fields, raw."""
    bad_fields = F.split(F.col("_bad_names"), ",")
    return parsed.where(F.col("_nbad") > 0).select("event_id", "received_at", bad_fields.alias("bad_fields"), "raw")


def decode_events(wire: DataFrame, strict: bool = False) -> DataFrame:
    """Typed telemetry rows for every wire row whose fields all decode.

    Output: seq (= event_id), timestamp (UTC, TIMESTAMP_NTZ), Turbine_ID, the 8 sensors.
    ``strict=True`` fails the query on the first row that does not decode.
    """
    require_columns(wire.columns, ["event_id"] + WIRE_FIELDS, "wire events")
    return _keep_decoded(_parsed(wire, ["event_id"]), strict)


def _keep_decoded(staged: DataFrame, strict: bool) -> DataFrame:
    if strict:
        ok = F.when(
            F.col("_nbad") > 0,
            F.raise_error(F.concat(F.lit("undecodable wire event: fields "), F.col("_bad_names"))),
        ).otherwise(F.lit(True))
    else:
        ok = F.col("_nbad") == 0
    return staged.where(ok).select(F.col("event_id").alias("seq"), *[F.col(c) for c in TELEMETRY_COLUMNS[1:]])


def decode_rejects(wire: DataFrame) -> DataFrame:
    """Wire rows that fail decoding: event_id, received_at, failing field names, raw message JSON."""
    raw = F.to_json(F.struct(*[F.col(f) for f in WIRE_FIELDS]), {"ignoreNullFields": "false"})
    staged = wire.select("event_id", "received_at", raw.alias("raw"), *WIRE_FIELDS)
    checked = _parsed(staged, ["event_id", "received_at", "raw"])
    bad_fields = F.split(F.col("_bad_names"), ",")
    return checked.where(F.col("_nbad") > 0).select("event_id", "received_at", bad_fields.alias("bad_fields"), "raw")


def decode_rejects_summary(wire: DataFrame) -> DataFrame:
    """Per UTC day of arrival, gateway and failing field: rejected messages, beside all messages of that day and gateway.

    Redelivered messages count once. Each message adds one row without a field, which counts
    messages, and one per failing field, so the messages are parsed and grouped only once.
    """
    messages = wire.select("event_id", "received_at", "source", *WIRE_FIELDS).dropDuplicates(["event_id"])
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    fields = F.split(F.concat(F.lit(","), F.col("_bad_names")), ",")
    counted = (
        _parsed(messages, ["received_at", "source"])
        .select(day.alias("day"), "source", F.explode(F.when(F.col("_nbad") > 0, fields).otherwise(F.array(F.lit("")))).alias("field"))
        .groupBy("day", "source", "field")
        .agg(F.count("*").alias("rejects"))
    )
    total = F.max(F.when(F.col("field") == "", F.col("rejects"))).over(Window.partitionBy("day", "source"))
    return counted.withColumn("messages", total).where("field <> ''").select("day", "source", "field", "rejects", "messages")


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """The typed telemetry rows of rejects (see ``decode_rejects``) whose only fault is notation.

    Repaired are a turbine's ``WT-`` prefix and ``.0`` suffix, and sensors with a decimal comma
    or full-width digits and points; times never are. One row per message.
    """
    fields = F.from_json("raw", ", ".join(f"`{f}` string" for f in WIRE_FIELDS))
    messages = rejects.select("event_id", fields.alias("fields")).select("event_id", "fields.*")
    full_width = "".join(map(chr, range(0xFF10, 0xFF1A))) + "\uff0e"
    repaired = {c: F.translate(F.col(c), "," + full_width, ".0123456789.") for c in SENSORS}
    repaired[KEY] = F.regexp_replace(F.regexp_replace(ascii_trim(F.col(KEY)), "^WT-", ""), r"\.0\z", "")
    return decode_events(messages.withColumns(repaired)).dropDuplicates(["seq"])


def select_sensors(readings: DataFrame, id_col: str = "row_seq") -> DataFrame:
    """The id, key and 8 sensors; fails naming every missing column; drops the label."""
    require_columns(readings.columns, [KEY] + SENSORS, "readings")
    lead = [id_col] if id_col in readings.columns else []
    return readings.select(*lead, KEY, *SENSORS)


def filter_entities(readings: DataFrame, ids: list[int] | tuple[int, ...] = (1, 2)) -> DataFrame:
    """Readings of the listed turbines only (pushed down to the scan as an IN filter)."""
    return readings.where(F.col(KEY).isin([int(i) for i in ids]))


def wire_time_text(ts_ntz: Column) -> Column:
    """UTC wall-clock time as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` (fraction only when non-zero)."""
    base = F.date_format(ts_ntz, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts_ntz, "SSSSSS")
    return F.concat(base, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")), F.lit("+00:00"))


def encode_events(
    ordered: DataFrame,
    start: datetime = datetime(2024, 6, 1),
    step_ms: int = 20,
    position_col: str = "position",
) -> DataFrame:
    """Wire messages of strings for positioned readings.

    The reading at position k is stamped ``start + (k - 1) * step_ms`` (UTC); the key is its
    decimal integer; each sensor is its shortest round-trip decimal text, null as 'nan'.
    """
    pos = F.col(position_col).cast("bigint")
    ts = F.timestamp_add("MILLISECOND", (pos - 1) * F.lit(step_ms), F.lit(start).cast("timestamp_ntz"))
    typed = ordered.select(
        pos.alias(position_col),
        wire_time_text(ts).alias(EVENT_TIME),
        F.col(KEY).cast("string").alias(KEY),
        *[F.col(s).cast("double").alias(s) for s in SENSORS],
    )
    texts = python_float_texts(typed, SENSORS)
    return texts.select(position_col, EVENT_TIME, KEY, *[F.coalesce(F.col(s), F.lit("nan")).alias(s) for s in SENSORS])


# Reference SQL (DuckDB, tables as views by name).
_SENSOR_SQL = ", ".join(SENSORS)
SELECT_SENSORS_SQL = f"SELECT row_seq, Turbine_ID, {_SENSOR_SQL} FROM labelled_readings WHERE split = 'test'"

FILTER_ENTITIES_SQL = f"SELECT row_seq, Turbine_ID, {_SENSOR_SQL} FROM labelled_readings WHERE split = 'test' AND Turbine_ID IN (1, 2)"

INTERLEAVE_ENTITIES_SQL = f"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY Turbine_ID ORDER BY row_seq) AS round
  FROM labelled_readings WHERE split = 'test' AND Turbine_ID IN (1, 2))
SELECT row_number() OVER (ORDER BY round, CASE Turbine_ID WHEN 1 THEN 0 ELSE 1 END) AS position, round,
  row_seq, Turbine_ID, {_SENSOR_SQL}
FROM r
"""

# The messages that decode_rejects lists, counted by day, gateway and field; ``rejected`` is its output.
DECODE_REJECTS_SUMMARY_SQL = """
WITH m AS (SELECT DISTINCT event_id, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day, source FROM wire_events),
     bad AS (SELECT DISTINCT event_id, unnest(bad_fields) AS field FROM rejected),
     totals AS (SELECT day, source, count(*) AS messages FROM m GROUP BY ALL)
SELECT day, source, field, count(*) AS rejects, any_value(messages) AS messages
FROM bad JOIN m USING (event_id) JOIN totals USING (day, source) GROUP BY day, source, field
"""
