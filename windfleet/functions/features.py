"""The five derived features, in the two profiles the model life cycle uses.

``serving`` is what the online path computes for every reading; ``training`` is what the
classifier was fitted on. They differ in four of five formulas, so a model records its
profile and refuses inputs of the other. Formulas are kept exactly as written (the
parentheses change the last bit). A zero divisor gives null rather than infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.schema import DERIVED, FEATURES, SENSORS, require_columns

SERVING = "serving"
TRAINING = "training"
PROFILES = (SERVING, TRAINING)


def derived_feature_columns(profile: str = SERVING) -> dict[str, Column]:
    """Column expressions for the five derived features of ``profile``."""
    rpm = F.col("Rotor_Speed_RPM")
    power = F.col("Power_Output_kW")
    oil = F.col("Gearbox_Oil_Temp_C")
    bearing = F.col("Generator_Bearing_Temp_C")
    vib = F.col("Vibration_Level_mmps")
    ambient = F.col("Ambient_Temp_C")
    hum = F.col("Humidity_pct")
    if profile == SERVING:
        return {
            "Thermal_Imbalance": oil - bearing,
            "Power_Efficiency": F.try_divide(power, rpm + F.lit(1e-5)),
            "Thermal_Stress": oil - ambient,
            "Vibration_per_RPM": F.try_divide(vib, rpm + F.lit(1e-5)),
            "Heat_Humidity_Index": ambient * (hum / F.lit(100.0)),
        }
    if profile == TRAINING:
        return {
            "Thermal_Imbalance": oil - bearing,
            "Power_Efficiency": F.try_divide(power, rpm + F.lit(0.001)),
            "Thermal_Stress": oil + bearing,
            "Vibration_per_RPM": F.try_divide(vib, rpm + F.lit(0.001)),
            "Heat_Humidity_Index": (oil * hum) / F.lit(100.0),
        }
    raise ValueError(f"unknown feature profile {profile!r}; expected one of {PROFILES}")


def add_features(df: DataFrame, profile: str = SERVING) -> DataFrame:
    """``df`` with the five derived features of ``profile`` added (or replaced)."""
    require_columns(df.columns, SENSORS, "readings")
    return df.withColumns(derived_feature_columns(profile))


def feature_array(profile_cols: list[str] | None = None) -> Column:
    """The 13 model features as one ``array<double>`` in model order, nulls kept."""
    return F.array(*[F.col(c).cast("double") for c in (profile_cols or FEATURES)])


__all__ = ["SERVING", "TRAINING", "PROFILES", "DERIVED", "derived_feature_columns", "add_features", "feature_array"]


def _sql_div(num: str, den: str) -> str:
    return f"CASE WHEN ({den}) = 0 THEN NULL ELSE ({num}) / ({den}) END"


# Reference SQL (DuckDB) for the two feature profiles, over telemetry and labelled_readings.
FEATURES_SERVING_SQL = f"""
SELECT seq, Turbine_ID, "timestamp",
  Gearbox_Oil_Temp_C - Generator_Bearing_Temp_C AS Thermal_Imbalance,
  {_sql_div("Power_Output_kW", "Rotor_Speed_RPM + 1e-5")} AS Power_Efficiency,
  Gearbox_Oil_Temp_C - Ambient_Temp_C AS Thermal_Stress,
  {_sql_div("Vibration_Level_mmps", "Rotor_Speed_RPM + 1e-5")} AS Vibration_per_RPM,
  Ambient_Temp_C * (Humidity_pct / 1e2) AS Heat_Humidity_Index
FROM telemetry
"""

FEATURES_TRAINING_SQL = f"""
SELECT row_seq, split, Turbine_ID,
  Gearbox_Oil_Temp_C - Generator_Bearing_Temp_C AS Thermal_Imbalance,
  {_sql_div("Power_Output_kW", "Rotor_Speed_RPM + 1e-3")} AS Power_Efficiency,
  Gearbox_Oil_Temp_C + Generator_Bearing_Temp_C AS Thermal_Stress,
  {_sql_div("Vibration_Level_mmps", "Rotor_Speed_RPM + 1e-3")} AS Vibration_per_RPM,
  (Gearbox_Oil_Temp_C * Humidity_pct) / 1e2 AS Heat_Humidity_Index
FROM labelled_readings
"""
