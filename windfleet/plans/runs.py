"""Runnable jobs over a folder of input tables: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file or folder per table (``telemetry.parquet``,
``wire_events.parquet``, ...). Jobs that write (tables, landing folders, checkpoints,
models) write under a fresh folder of the session's checkpoint root.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windfleet.functions.features import SERVING, TRAINING, add_features, feature_array
from windfleet.operators import decisions as DEC
from windfleet.operators import evaluation as E
from windfleet.operators import kpi, latest, model_decisions, store
from windfleet.operators.alerts import alert_episodes as _alerts
from windfleet.operators.alerts import maintenance_worklist as _worklist
from windfleet.operators.asof import point_in_time_join as _pit
from windfleet.operators.boosting import SoftmaxBoosting, SoftmaxModel, boosting_params_from
from windfleet.operators.diagnosis import diagnose_entities as _diagnose
from windfleet.operators.diagnosis import feature_detail as _feature_detail
from windfleet.operators.diagnosis import fleet_summary as _fleet_summary
from windfleet.operators.diagnosis import score_readings as _score_readings
from windfleet.operators.events import decode_events as _decode
from windfleet.operators.events import decode_rejects as _rejects
from windfleet.operators.events import decode_rejects_summary as _rejects_summary
from windfleet.operators.events import encode_events as _encode
from windfleet.operators.events import filter_entities as _filter
from windfleet.operators.events import select_sensors as _select
from windfleet.operators.model import BoostingParams, dealt, score_with_labels
from windfleet.operators.ordering import interleave_entities as _interleave
from windfleet.operators.readings import validate_readings as _validate_readings
from windfleet.operators.skew import training_serving_skew as _skew
from windfleet.plans import jobs
from windfleet.schema import DERIVED, FEATURES, KEY, LABEL, TELEMETRY_COLUMNS
from windfleet.session import fresh_dir, path_exists
from windfleet.sources.files import labelled_readings_scan as _scan_labelled
from windfleet.sources.files import parquet_glob_scan as _glob
from windfleet.sources.landing import publish, wire_stream
from windfleet.sources.online_store import OnlineStore
from windfleet.sources.tables import TelemetryTable
from windfleet.streaming import ingest as ING
from windfleet.streaming import means
from windfleet.streaming.history import FeatureHistory
from windfleet.streaming import online as ONL

RUN_TIME = datetime(2024, 6, 1)
EXPIRY_AS_OF = datetime(2024, 5, 22, 12)
MATERIALIZE_WINDOW = (datetime(2024, 1, 1), datetime(2024, 3, 1))
REFRESH_WINDOWS = [
    (datetime(2024, 1, 1), datetime(2024, 2, 17)),
    (datetime(2024, 2, 16, 12), datetime(2024, 2, 18)),
]
REFRESH_AS_OF = datetime(2024, 5, 9, 2)
ASKED_FEATURES = [
    f"turbine_features:{f}" for f in ("Rotor_Speed_RPM", "Power_Output_kW", "Thermal_Stress", "Vibration_Level_mmps")
]
# Bounds of a micro-batch when these jobs drain a whole landed table, and the batches they aim at between them.
# Each batch adds a file for every turbine in it, so a long backlog is taken in large batches, not in many.
STREAM_BATCH = (20_000, 5_000_000)
STREAM_BATCHES = 3
STREAM_FILE_ROWS = 5000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


# ---------------------------------------------------------------- decisions on scores


def validate_probabilities(spark, data_dir):
    return DEC.validate_probabilities(table(spark, data_dir, "score_log"))


def decision_cascade(spark, data_dir):
    return DEC.decision_cascade(table(spark, data_dir, "score_log"))


def cumulated_risk(spark, data_dir):
    return DEC.cumulated_risk(table(spark, data_dir, "score_log"))


def decision_explanation(spark, data_dir):
    return DEC.decision_explanation(table(spark, data_dir, "score_log"))


def risk_bands(spark, data_dir):
    return DEC.risk_bands(table(spark, data_dir, "score_log"))


def probability_breakdown(spark, data_dir):
    return DEC.probability_breakdown(table(spark, data_dir, "score_log"))


def alert_episodes(spark, data_dir):
    return _alerts(table(spark, data_dir, "score_log"))


def maintenance_worklist(spark, data_dir):
    return _worklist(table(spark, data_dir, "score_log"), table(spark, data_dir, "telemetry"))


# ---------------------------------------------------------------- manual readings and diagnoses


def validate_readings(spark, data_dir):
    return _validate_readings(table(spark, data_dir, "manual_readings"))


def score_readings(spark, data_dir):
    return _score_readings(table(spark, data_dir, "manual_readings"))


def online_state(spark, data_dir) -> DataFrame:
    return store.latest_feature_rows(table(spark, data_dir, "feature_history"))


def diagnose_entities(spark, data_dir):
    return _diagnose(table(spark, data_dir, "entity_requests"), online_state(spark, data_dir))


def fleet_summary(spark, data_dir):
    return _fleet_summary(diagnose_entities(spark, data_dir))


def feature_detail(spark, data_dir):
    return _feature_detail(diagnose_entities(spark, data_dir))


def diagnose_with_trained_model(spark, data_dir):
    model = trained_model(spark, data_dir)
    return _diagnose(table(spark, data_dir, "entity_requests"), online_state(spark, data_dir), scorer=model.scorer(), rounded=False)


# ---------------------------------------------------------------- KPIs and latest values


def telemetry_overview(spark, data_dir):
    return kpi.telemetry_overview(table(spark, data_dir, "telemetry"))


def turbine_kpi(spark, data_dir):
    return kpi.turbine_kpi(table(spark, data_dir, "telemetry"))


def health_kpi(spark, data_dir):
    return kpi.health_kpi(table(spark, data_dir, "telemetry"))


def latest_per_entity(spark, data_dir):
    return latest.latest_per_entity(table(spark, data_dir, "telemetry"), order="event")


def latest_row_per_entity(spark, data_dir):
    return latest.latest_row_per_entity(table(spark, data_dir, "telemetry"))


def latest_per_entity_arrival(spark, data_dir):
    return latest.latest_per_entity(table(spark, data_dir, "telemetry"), order="arrival")


def fleet_health_trend(spark, data_dir):
    return kpi.fleet_health_trend(table(spark, data_dir, "telemetry"))


def power_curve_performance(spark, data_dir):
    return kpi.power_curve_performance(table(spark, data_dir, "telemetry"))


def yaw_loss_estimate(spark, data_dir):
    return kpi.yaw_loss_estimate(table(spark, data_dir, "telemetry"))


def features_serving(spark, data_dir):
    t = add_features(table(spark, data_dir, "telemetry"), SERVING)
    return t.select("seq", KEY, "timestamp", *DERIVED)


def features_training(spark, data_dir):
    t = add_features(table(spark, data_dir, "labelled_readings"), TRAINING)
    return t.select("row_seq", "split", KEY, *DERIVED)


def feature_matrix(spark, data_dir):
    t = add_features(table(spark, data_dir, "labelled_readings"), TRAINING)
    return t.select("row_seq", "split", feature_array(FEATURES).alias("features"), F.col(LABEL).alias("label"))


def training_serving_skew(spark, data_dir):
    train = table(spark, data_dir, "labelled_readings").where(F.col("split") == "train")
    return _skew(add_features(train, TRAINING), table(spark, data_dir, "feature_history"))


def label_distribution(spark, data_dir):
    lr = table(spark, data_dir, "labelled_readings")
    return E.label_distribution(lr.where(F.col("split") == "train"))


# ---------------------------------------------------------------- wire events


def decode_events(spark, data_dir):
    return _decode(table(spark, data_dir, "wire_events"))


def decode_rejects(spark, data_dir):
    return _rejects(table(spark, data_dir, "wire_events"))


def decode_rejects_summary(spark, data_dir):
    return _rejects_summary(table(spark, data_dir, "wire_events"))


def recover_rejects(spark, data_dir):
    """The recovered messages; those that stay rejected are written to the shared folder."""
    quarantine = deliver(spark, "quarantine", rejects=_rejects(table(spark, data_dir, "wire_events")))
    t = TelemetryTable.fresh(spark, fresh_dir(spark, "lakehouse"))
    left = jobs.recover_rejects(spark.read.parquet(f"{quarantine}/rejects"), t)
    deliver(spark, "quarantine", rejects=left)
    return t.scan(view=None)


def _test_readings(spark, data_dir) -> DataFrame:
    return table(spark, data_dir, "labelled_readings").where(F.col("split") == "test")


def select_sensors(spark, data_dir):
    return _select(_test_readings(spark, data_dir))


def filter_entities(spark, data_dir):
    return _filter(_select(_test_readings(spark, data_dir)), (1, 2))


def interleave_entities(spark, data_dir):
    return _interleave(_select(_test_readings(spark, data_dir)), (1, 2))


def encode_events(spark, data_dir):
    return _encode(_interleave(_select(_test_readings(spark, data_dir)), (1, 2)))


def publish_events(spark, data_dir):
    encoded = _encode(_interleave(_select(_test_readings(spark, data_dir)), (1, 2)))
    return jobs.publish_events(encoded, fresh_dir(spark, "landing"))


def replay_events(spark, data_dir):
    return jobs.replay_events(table(spark, data_dir, "labelled_readings"), fresh_dir(spark, "landing"))


def labelled_readings_scan(spark, data_dir):
    return _scan_labelled(spark, f"{data_dir.rstrip('/')}/labelled_readings.parquet")


# ---------------------------------------------------------------- telemetry table


def _loaded_table(spark, data_dir, batches: int = 1) -> TelemetryTable:
    """The telemetry table after appends of about equal size, in the order in which readings arrived."""
    t = TelemetryTable.fresh(spark, fresh_dir(spark, "lakehouse"))
    rows = table(spark, data_dir, "telemetry").select(*TELEMETRY_COLUMNS)
    cuts = rows.approxQuantile("seq", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    place = sum((F.coalesce(F.col("seq") >= cut, F.lit(False)).cast("int") for cut in cuts), F.lit(0))
    for i in range(len(cuts) + 1):
        t.append(rows.where(place == i) if cuts else rows)
    return t


def table_create(spark, data_dir):
    t = _loaded_table(spark, data_dir)
    return t.create(recreate=False).describe()


def table_append(spark, data_dir):
    return _loaded_table(spark, data_dir, batches=2).scan(view=None)


def table_scan(spark, data_dir):
    return _loaded_table(spark, data_dir).scan(view="sensor_telemetry_view")


def table_info(spark, data_dir):
    return _loaded_table(spark, data_dir).info()


def telemetry_compact(spark, data_dir):
    """The nightly upkeep after many small appends; its report is written to the shared folder."""
    t = _loaded_table(spark, data_dir, batches=8)
    done = t.compact()
    t.remove_replaced()
    deliver(spark, "compaction-reports", files=spark.createDataFrame([done]))
    return t.scan(view=None)


def raw_file_kpi(spark, data_dir):
    t = _loaded_table(spark, data_dir)
    return kpi.raw_file_kpi(_glob(spark, t.data_location()))


def parquet_glob_scan(spark, data_dir):
    t = _loaded_table(spark, data_dir)
    return _glob(spark, t.data_location())


def lakehouse_verify(spark, data_dir):
    """The consistency check; table info and KPIs are written to the shared folder."""
    check = jobs.lakehouse_verify(_loaded_table(spark, data_dir))
    deliver(spark, "lakehouse-reports", info=check.info, turbine_kpi=check.turbine_kpi, health_kpi=check.health_kpi)
    return check.summary


# ---------------------------------------------------------------- streams


class Landed(NamedTuple):
    """A landing folder and how its messages are read: a long backlog in larger micro-batches."""

    path: str
    batch_size: int
    rows_per_file: int

    def stream(self, spark: SparkSession) -> DataFrame:
        return wire_stream(spark, self.path, self.batch_size, self.rows_per_file)


def _landed_wire(spark, data_dir) -> Landed:
    wire = table(spark, data_dir, "wire_events")
    least, most = STREAM_BATCH
    # An eighth more than the share of a batch: the last file of each of the published ranges isn't full.
    batch_size = min(max(-(-wire.count() * 9 // (8 * STREAM_BATCHES)), least), most)
    landed = Landed(fresh_dir(spark, "landing"), batch_size, max(STREAM_FILE_ROWS, batch_size // 64))
    publish(wire, landed.path, "event_id", rows_per_file=landed.rows_per_file)
    return landed


def stream_source(spark, data_dir):
    landing = _landed_wire(spark, data_dir)
    out, cp = fresh_dir(spark, "stream-source"), fresh_dir(spark, "checkpoint")
    q = landing.stream(spark).writeStream.format("parquet").option("checkpointLocation", cp).trigger(availableNow=True).start(out)
    q.awaitTermination()
    return spark.read.parquet(out)


def _ingested(spark, data_dir):
    landing = _landed_wire(spark, data_dir)
    root = fresh_dir(spark, "ingest")
    t = TelemetryTable.fresh(spark, f"{root}/warehouse")
    q = ING.start_ingest(
        landing.stream(spark), t, f"{root}/rejects", f"{root}/state", f"{root}/checkpoint", trigger={"availableNow": True}
    )
    ING.run_until_done(q)
    return t, root


def stream_ingest(spark, data_dir):
    t, _ = _ingested(spark, data_dir)
    return t.scan(view=None)


def stream_ingest_metrics(spark, data_dir):
    _, root = _ingested(spark, data_dir)
    return ING.ingest_metrics(spark, f"{root}/state")


def bounded_run(spark, data_dir):
    """Two runs on one checkpoint: 2 micro-batches (or fewer, if there are no more), then a restart that drains the rest."""
    landing = _landed_wire(spark, data_dir)
    root = fresh_dir(spark, "ingest")
    t = TelemetryTable.fresh(spark, f"{root}/warehouse")
    args = (t, f"{root}/rejects", f"{root}/state", f"{root}/checkpoint")
    small = landing._replace(batch_size=landing.rows_per_file).stream(spark)
    ING.run_until_done(ING.start_ingest(small, *args, max_batches=2, trigger={"availableNow": True}))
    first = ING.ingest_metrics(spark, f"{root}/state").count()
    ING.run_until_done(ING.start_ingest(landing.stream(spark), *args, trigger={"availableNow": True}))
    m = ING.ingest_metrics(spark, f"{root}/state")
    return m.withColumn("run", F.when(F.col("batch_number") <= first, F.lit(1)).otherwise(F.lit(2)))


def stream_online_upsert(spark, data_dir):
    landing = _landed_wire(spark, data_dir)
    root = fresh_dir(spark, "online")
    q = ONL.start_online_upsert(landing.stream(spark), f"{root}/store", f"{root}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return ONL.online_rows(spark, f"{root}/store")


def stream_diagnosis(spark, data_dir):
    landing = _landed_wire(spark, data_dir)
    root = fresh_dir(spark, "diagnosis")
    q = ONL.start_stream_diagnosis(landing.stream(spark), f"{root}/out", f"{root}/checkpoint", trigger={"availableNow": True})
    q.awaitTermination()
    return ONL.current_diagnoses(spark, f"{root}/out")


def stream_ten_minute_means(spark, data_dir):
    landing = _landed_wire(spark, data_dir)
    root = fresh_dir(spark, "means")
    means.start_window_means(landing.stream(spark), root, f"{root}/checkpoint", trigger={"availableNow": True}).awaitTermination()
    return means.window_means(spark, root)


# ---------------------------------------------------------------- feature store


def assign_timestamps(spark, data_dir):
    test = _test_readings(spark, data_dir).select("row_seq", KEY)
    return store.assign_timestamps(test, RUN_TIME).select("row_seq", KEY, "timestamp", "created_timestamp")


def offline_features(spark, data_dir):
    return store.offline_features(_test_readings(spark, data_dir), RUN_TIME)


def offline_store_write(spark, data_dir):
    path = fresh_dir(spark, "offline-store")
    store.write_offline_store(store.offline_features(_test_readings(spark, data_dir), RUN_TIME), path)
    return store.read_offline_store(spark, path)


def prepare_offline_store(spark, data_dir):
    lr = _scan_labelled(spark, f"{data_dir.rstrip('/')}/labelled_readings.parquet")
    history, profile = jobs.prepare_offline_store(lr, fresh_dir(spark, "offline-store"), RUN_TIME)
    deliver(spark, "offline-store-reports", profile=profile)
    return history


def history_from_telemetry(spark, data_dir, runs: int = 4):
    """The history after as many runs, each finding a further part of the telemetry arrived."""
    telemetry = table(spark, data_dir, "telemetry")
    history = FeatureHistory(spark, fresh_dir(spark, "feature-history"))
    first, last = telemetry.agg(F.min("seq"), F.max("seq")).first()
    for run in range(1, runs + 1) if last is not None else []:
        history.take(telemetry.where(F.col("seq") <= first + (last - first) * run // runs))
    return history.rows()


def feature_view(spark, data_dir):
    history = table(spark, data_dir, "feature_history")
    store.TURBINE_FEATURES.check(history)
    return store.TURBINE_FEATURES.describe(spark)


def online_expiry(spark, data_dir):
    return store.online_expiry(online_state(spark, data_dir), EXPIRY_AS_OF)


def online_lookup(spark, data_dir):
    return store.online_lookup(table(spark, data_dir, "entity_requests"), online_state(spark, data_dir))


def missing_entities(spark, data_dir):
    return store.missing_entities(table(spark, data_dir, "entity_requests"), online_state(spark, data_dir))


def point_in_time_join(spark, data_dir):
    return _pit(table(spark, data_dir, "entity_requests"), table(spark, data_dir, "feature_history"))


def materialize(spark, data_dir):
    rows = store.materialize_rows(table(spark, data_dir, "feature_history"), *MATERIALIZE_WINDOW)
    online = OnlineStore(spark, fresh_dir(spark, "online-store"))
    online.load(rows)
    return online.rows()


def online_store_refresh(spark, data_dir):
    """The nightly job: load a newer, overlapping window into the existing store, then drop expired turbines."""
    history = table(spark, data_dir, "feature_history")
    online = OnlineStore(spark, fresh_dir(spark, "online-store"))
    for window in REFRESH_WINDOWS:
        online.load(store.materialize_rows(history, *window))
    online.drop_expired(REFRESH_AS_OF)
    return online.rows()


def features_by_reference(spark, data_dir):
    """The features named below, for every request, from the refreshed online store."""
    online = online_store_refresh(spark, data_dir)
    return store.features_by_reference(table(spark, data_dir, "entity_requests"), online, ASKED_FEATURES)


def store_profile(spark, data_dir):
    return store.store_profile(table(spark, data_dir, "feature_history"))


# ---------------------------------------------------------------- model


_MODELS: dict[tuple, str] = {}


def trained_model(spark: SparkSession, data_dir: str, params: BoostingParams = BoostingParams()) -> SoftmaxModel:
    """The training job's saved model for ``data_dir``; trained on first use in this session, and when its readings change."""
    readings = table(spark, data_dir, "labelled_readings")
    version = readings.agg(F.max("_metadata.file_modification_time"), F.count("*")).first()
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"), *version)
    path = _MODELS.get(key)
    if path is None or not path_exists(spark, path):
        path = fresh_dir(spark, "model")
        SoftmaxBoosting(boosting_params_from(params)).fit(readings.where(F.col("split") == "train")).save(path)
        _MODELS[key] = path
    return SoftmaxModel.load(spark, path)


def deliver(spark: SparkSession, purpose: str, **reports: DataFrame) -> str:
    """Write a job's reports side by side, each under its name; returns their folder."""
    folder = fresh_dir(spark, purpose)
    for name, report in reports.items():
        report.write.parquet(f"{folder}/{name}")
    return folder


def train_and_evaluate(spark, data_dir):
    """The evaluation report; the job's other reports are written to the shared folder."""
    done = jobs.train_and_evaluate(table(spark, data_dir, "labelled_readings"), model=trained_model(spark, data_dir))
    deliver(
        spark, "training-reports", label_distribution=done.label_distribution, accuracy=done.accuracy,
        confusion=done.confusion, importance=done.importance,
    )
    return done.report


def balanced_weights(spark, data_dir):
    lr = table(spark, data_dir, "labelled_readings")
    return E.balanced_weights(lr.where(F.col("split") == "train"))


def train_classifier(spark, data_dir):
    model = trained_model(spark, data_dir)
    return score_with_labels(model, _test_readings(spark, data_dir))


def predict_proba(spark, data_dir):
    model = trained_model(spark, data_dir)
    return score_with_labels(model, _test_readings(spark, data_dir)).drop("predicted_label")


def model_roundtrip(spark, data_dir):
    model = trained_model(spark, data_dir)
    path = fresh_dir(spark, "model-copy")
    model.save(path)
    again = SoftmaxModel.load(spark, path)
    return score_with_labels(again, _test_readings(spark, data_dir)).drop("predicted_label")


def _scored_test(spark, data_dir) -> DataFrame:
    return trained_model(spark, data_dir).scorer()(dealt(_test_readings(spark, data_dir)))


def decision_backtest(spark, data_dir):
    return model_decisions.decision_backtest(_scored_test(spark, data_dir))


def threshold_sweep(spark, data_dir):
    return model_decisions.threshold_sweep(_scored_test(spark, data_dir))


def risk_history(spark, data_dir):
    """Copies of a reading (equal ``seq``) count once; readings without turbine or time are left out."""
    readings = table(spark, data_dir, "telemetry").where(F.col(KEY).isNotNull() & F.col("timestamp").isNotNull())
    return model_decisions.risk_history(trained_model(spark, data_dir).scorer()(readings.dropDuplicates(["seq"])))


def feature_importance(spark, data_dir):
    return jobs.feature_importance_table(spark, trained_model(spark, data_dir))


def _stand_in(spark, data_dir) -> DataFrame:
    return E.stand_in_predictions(_test_readings(spark, data_dir))


def predict_label(spark, data_dir):
    return _stand_in(spark, data_dir)


def accuracy(spark, data_dir):
    return E.accuracy(_stand_in(spark, data_dir))


def confusion_matrix(spark, data_dir):
    return E.confusion_matrix(_stand_in(spark, data_dir))


def classification_report(spark, data_dir):
    return E.classification_report(E.confusion_matrix(_stand_in(spark, data_dir)))


def softmax_boosting(spark, data_dir):
    return trained_model(spark, data_dir).score(_test_readings(spark, data_dir))
