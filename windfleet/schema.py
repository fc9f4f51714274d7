"""Names, types and fixed rules shared by every job.

The eight sensor readings, in the order every table, message and model uses them,
with the inclusive validity range the manual-input check applies to each.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "Turbine_ID"
EVENT_TIME = "timestamp"
CREATED_TIME = "created_timestamp"
LABEL = "Maintenance_Label"

# The eight sensor columns in their fixed order, with (unit, lowest, highest) valid values.
SENSOR_RANGES: dict[str, tuple[str, float, float]] = {
    "Rotor_Speed_RPM": ("rpm", 0.0, 50.0),
    "Wind_Speed_mps": ("m/s", 0.0, 40.0),
    "Power_Output_kW": ("kW", 0.0, 3000.0),
    "Gearbox_Oil_Temp_C": ("°C", 0.0, 150.0),
    "Generator_Bearing_Temp_C": ("°C", 0.0, 150.0),
    "Vibration_Level_mmps": ("mm/s", 0.0, 20.0),
    "Ambient_Temp_C": ("°C", -30.0, 60.0),
    "Humidity_pct": ("%", 0.0, 100.0),
}
SENSORS: list[str] = list(SENSOR_RANGES)

# The five derived features, in model order after the sensors.
DERIVED: list[str] = [
    "Thermal_Imbalance",
    "Power_Efficiency",
    "Thermal_Stress",
    "Vibration_per_RPM",
    "Heat_Humidity_Index",
]
FEATURES: list[str] = SENSORS + DERIVED

# Class index -> display name of the maintenance label.
LABEL_NAMES: dict[int, str] = {
    0: "Normal (Healthy)",
    1: "Maintenance Suggested",
    2: "Immediate Maintenance Required",
}
UNKNOWN_LABEL = "Unknown"
NUM_CLASSES = 3

# Fields of one wire message, in wire order (all strings on the wire).
WIRE_FIELDS: list[str] = [EVENT_TIME, KEY] + SENSORS

_SENSOR_FIELDS = [T.StructField(s, T.DoubleType(), True) for s in SENSORS]
_DERIVED_FIELDS = [T.StructField(s, T.DoubleType(), True) for s in DERIVED]

TELEMETRY_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), True),
        T.StructField(EVENT_TIME, T.TimestampNTZType(), True),
        T.StructField(KEY, T.LongType(), True),
        *_SENSOR_FIELDS,
    ]
)
TELEMETRY_COLUMNS = [f.name for f in TELEMETRY_SCHEMA.fields]

WIRE_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        *[T.StructField(f, T.StringType(), True) for f in WIRE_FIELDS],
        T.StructField("source", T.StringType(), True),
        T.StructField("extra", T.StringType(), True),
    ]
)

LABELLED_SCHEMA = T.StructType(
    [
        T.StructField("row_seq", T.LongType(), True),
        T.StructField("split", T.StringType(), True),
        T.StructField(KEY, T.LongType(), True),
        *_SENSOR_FIELDS,
        T.StructField(LABEL, T.IntegerType(), True),
    ]
)

FEATURE_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField(KEY, T.LongType(), True),
        T.StructField(EVENT_TIME, T.TimestampType(), True),
        T.StructField(CREATED_TIME, T.TimestampType(), True),
        *_SENSOR_FIELDS,
        *_DERIVED_FIELDS,
    ]
)
FEATURE_HISTORY_COLUMNS = [f.name for f in FEATURE_HISTORY_SCHEMA.fields]


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from ``columns`` (exact, case-sensitive), in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(columns: list[str], required: list[str], what: str = "input") -> None:
    """Raise one error naming every required column that is missing."""
    missing = missing_columns(columns, required)
    if missing:
        raise ValueError(f"{what} is missing required columns: {', '.join(missing)}")
