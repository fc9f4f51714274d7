"""End-to-end jobs composed from the operators; each takes its inputs and output locations."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfleet.operators import evaluation as E
from windfleet.operators.events import encode_events, filter_entities, repair_rejects, select_sensors
from windfleet.operators.kpi import health_kpi, raw_file_kpi, telemetry_overview, turbine_kpi
from windfleet.operators.model import BoostingParams, MaintenanceModel, score_with_labels, train_classifier
from windfleet.operators.ordering import interleave_entities
from windfleet.operators.store import offline_features, read_offline_store, store_profile, write_offline_store
from windfleet.schema import KEY, LABEL, WIRE_FIELDS
from windfleet.session import fresh_dir
from windfleet.sources.files import parquet_glob_scan
from windfleet.sources.landing import publish, read_landed
from windfleet.sources.tables import TelemetryTable


@dataclass
class TrainingReport:
    """Everything the training job reports, as DataFrames (plus the fitted model)."""

    model: MaintenanceModel
    label_distribution: DataFrame
    predictions: DataFrame
    accuracy: DataFrame
    confusion: DataFrame
    report: DataFrame
    importance: DataFrame


def feature_importance_table(spark: SparkSession, model: MaintenanceModel) -> DataFrame:
    """13 rows: rank, feature, importance and percent of the total."""
    rows = model.feature_importance()
    total = sum(v for _, v in rows) or 1.0
    ordered = sorted(rows, key=lambda r: (-r[1], r[0]))
    data = [(i + 1, name, float(v), 100.0 * v / total) for i, (name, v) in enumerate(ordered)]
    return spark.createDataFrame(data, "rank int, feature string, importance double, pct double")


def train_and_evaluate(
    labelled: DataFrame,
    model_path: str | None = None,
    params: BoostingParams = BoostingParams(),
    model: MaintenanceModel | None = None,
) -> TrainingReport:
    """Fit on split='train', evaluate on split='test', rank features, save the model.

    ``model`` skips the fit when the same training run already produced one.
    """
    spark = labelled.sparkSession
    train = labelled.where(F.col("split") == "train")
    test = labelled.where(F.col("split") == "test")
    if model is None:
        model = train_classifier(train, params)
        if model_path:
            model.save(model_path)
    pred = score_with_labels(model, test).join(test.select("row_seq", F.col(LABEL).alias("label")), "row_seq")
    predictions = fresh_dir(spark, "predictions")  # which all reports read, so the readings are scored once
    pred.write.parquet(predictions)
    pred = spark.read.parquet(predictions)
    cm = E.confusion_matrix(pred)
    return TrainingReport(
        model=model,
        label_distribution=E.label_distribution(train),
        predictions=pred,
        accuracy=E.accuracy(pred),
        confusion=cm,
        report=E.classification_report(cm),
        importance=feature_importance_table(spark, model),
    )


def prepare_offline_store(labelled: DataFrame, history_path: str, run_time: datetime) -> tuple[DataFrame, DataFrame]:
    """Test-split readings -> serving features with hourly timelines, written as the history.

    Returns (the history read back, its profile).
    """
    test = labelled.where(F.col("split") == "test")
    write_offline_store(offline_features(test, run_time), history_path)
    history = read_offline_store(labelled.sparkSession, history_path)
    return history, store_profile(history)


def encoded_replay(labelled: DataFrame, ids=(1, 2), start: datetime = datetime(2024, 6, 1)) -> DataFrame:
    """Test-split readings of the chosen turbines, interleaved and encoded as wire messages."""
    test = labelled.where(F.col("split") == "test")
    chosen = filter_entities(select_sensors(test), ids)
    return encode_events(interleave_entities(chosen, ids), start=start)


def publish_events(encoded: DataFrame, landing: str, up_to: int | None = None, rows_per_file: int = 50) -> DataFrame:
    """Land encoded messages (offset = position) for the stream reader; returns them read back."""
    spark = encoded.sparkSession
    wire = encoded.select(
        F.col("position").alias("event_id"),
        F.current_timestamp().alias("received_at"),
        *WIRE_FIELDS,
        F.lit("replay").alias("source"),
        F.lit(None).cast("string").alias("extra"),
    )
    publish(wire, landing, "event_id", rows_per_file=rows_per_file, up_to=up_to)
    landed = read_landed(spark, landing)
    return landed.select(F.col("event_id").alias("position"), *WIRE_FIELDS)


def replay_events(labelled: DataFrame, landing: str, ids=(1, 2), up_to: int | None = None) -> DataFrame:
    """The replay job: chosen turbines' test readings, interleaved, encoded and published."""
    return publish_events(encoded_replay(labelled, ids), landing, up_to=up_to)


def recover_rejects(rejects: DataFrame, table: TelemetryTable) -> DataFrame:
    """Append the rejects that can be repaired to the table, and return those that stay rejected.

    A message that is in the table already is not appended again, so the job can be repeated,
    also after a failure at any point.
    """
    repaired = repair_rejects(rejects)
    ends = repaired.agg(F.min("seq").alias("first"), F.max("seq").alias("last")).first()
    if ends.first is None:
        return rejects
    landed = table.scan(view=None).where(F.col("seq").between(ends.first, ends.last)).select("seq")
    new = repaired.join(landed, "seq", "left_anti").select(*repaired.columns)
    if not new.isEmpty():
        table.append(new)
    return rejects.join(repaired.select(F.col("seq").alias("event_id")), "event_id", "left_anti").select(*rejects.columns)


@dataclass
class LakehouseCheck:
    summary: DataFrame
    info: DataFrame
    turbine_kpi: DataFrame
    health_kpi: DataFrame


def lakehouse_verify(table: TelemetryTable) -> LakehouseCheck:
    """Overview from the catalog version against a direct read of the data files, plus KPIs."""
    spark = table.spark
    current = table.scan(view="sensor_telemetry_view")
    overview = telemetry_overview(current)
    try:
        raw = raw_file_kpi(parquet_glob_scan(spark, table.data_location())).first()
        raw_rows, raw_avg = raw.total_rows, raw.avg_power_kw
    except Exception:
        raw_rows, raw_avg = None, None
    summary = overview.select(
        F.col("total_rows").alias("table_rows"),
        "turbines",
        "first_event",
        "last_event",
        F.lit(raw_rows).cast("bigint").alias("raw_rows"),
        F.lit(raw_avg).cast("double").alias("raw_avg_power_kw"),
        (F.lit(raw_rows).cast("bigint") == F.col("total_rows")).alias("consistent"),
    )
    return LakehouseCheck(summary, table.info(), turbine_kpi(current), health_kpi(current))


__all__ = [
    "TrainingReport",
    "train_and_evaluate",
    "prepare_offline_store",
    "encoded_replay",
    "publish_events",
    "replay_events",
    "lakehouse_verify",
    "feature_importance_table",
    "KEY",
]
