"""The feature history, grown from the telemetry table run by run.

A run takes the readings that arrived since the run before, by their place of arrival
(``seq``), and adds them with their features. Of readings of one turbine and time the
one that arrived last stands, also against rows of earlier runs, so late events and
corrections find their place however telemetry is split into runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windfleet.functions.features import FEATURES_SERVING_SQL, SERVING, add_features
from windfleet.schema import CREATED_TIME, DERIVED, EVENT_TIME, FEATURE_HISTORY_COLUMNS, FEATURE_HISTORY_SCHEMA, FEATURES, KEY, SENSORS
from windfleet.streaming.online import Changelog


def _as_utc(wall: Column) -> Column:
    """A UTC wall-clock time as a TIMESTAMP, whatever the session's time zone."""
    parts = [F.year(wall), F.month(wall), F.day(wall), F.hour(wall), F.minute(wall), F.extract(F.lit("SECOND"), wall)]
    return F.make_timestamp(*parts, F.lit("UTC"))


class FeatureHistory(Changelog):
    """The history in a folder of its own; one job at a time may add to it."""

    def combined(self, log: DataFrame) -> DataFrame:
        row = F.struct("seq", *FEATURES, "written_at")
        return log.groupBy(KEY, EVENT_TIME).agg(F.max_by(row, "seq").alias("row")).select(KEY, EVENT_TIME, "row.*")

    def take(self, telemetry: DataFrame) -> bool:
        """Add the readings that arrived since the last run; False if there are none.

        Readings without a turbine or a time are left out. A run that fails adds nothing.
        """
        new = telemetry.where(F.col(KEY).isNotNull() & F.col(EVENT_TIME).isNotNull())
        log = self.log()
        if log is not None:
            new = new.where(F.col("seq") > log.agg(F.max("seq")).first()[0])
        if new.isEmpty():
            return False
        rows = add_features(new, SERVING).select("seq", KEY, _as_utc(F.col(EVENT_TIME)).alias(EVENT_TIME), *FEATURES)
        self.write(rows, max([self._merged_up_to(), *self.batches()]) + 1)
        return True

    def rows(self) -> DataFrame:
        """One row per turbine and time; ``created_timestamp`` is when its run wrote it."""
        current = self.current()
        if current is None:
            return self.spark.createDataFrame([], FEATURE_HISTORY_SCHEMA)
        return current.withColumnRenamed("written_at", CREATED_TIME).select(*FEATURE_HISTORY_COLUMNS)


# Reference SQL (DuckDB, over telemetry): the history after any number of runs, without the times they ran.
FEATURE_HISTORY_SQL = f"""
SELECT Turbine_ID, t."timestamp", {", ".join(SENSORS + DERIVED)}
FROM telemetry t JOIN (SELECT seq, {", ".join(DERIVED)} FROM ({FEATURES_SERVING_SQL})) USING (seq)
WHERE Turbine_ID IS NOT NULL AND t."timestamp" IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY Turbine_ID, t."timestamp" ORDER BY seq DESC) = 1
"""
