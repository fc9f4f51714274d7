"""The stored online state: one current feature row per turbine, replaced as a whole.

The state holds a row per turbine, not per reading, so each change writes it anew as the
next version and stays compact. A version counts once its write job has completed, so a
reader or a restarted job never sees half a change.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from windfleet.operators.store import latest_feature_rows, online_expiry
from windfleet.schema import FEATURE_HISTORY_COLUMNS, FEATURE_HISTORY_SCHEMA
from windfleet.session import complete_folders, remove_folder


class OnlineStore:
    """The online state in the folder ``root``; one job at a time may change it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: list[str] = []

    def rows(self) -> DataFrame:
        """The current row of every turbine. Loads don't alter the result; read again after ``drop_expired``."""
        versions = complete_folders(self.spark, self.root)
        if not versions:
            return self.spark.createDataFrame([], FEATURE_HISTORY_SCHEMA)
        return self.spark.read.schema(FEATURE_HISTORY_SCHEMA).parquet(f"{self.root}/{versions[-1]}")

    def load(self, rows: DataFrame) -> None:
        """Take in feature rows: a turbine's row gives way to a newer one, never to an older one."""
        self._replace(latest_feature_rows(self.rows().unionByName(rows.select(*FEATURE_HISTORY_COLUMNS))))

    def drop_expired(self, as_of: datetime, ttl: timedelta = timedelta(days=30)) -> None:
        """Remove the turbines whose row was written ``ttl`` or longer before ``as_of`` (UTC).

        Older versions that this object wrote are deleted, as they still hold those rows.
        Versions left by earlier jobs are no longer read, and are for the folder's owner to delete.
        """
        self._replace(online_expiry(self.rows(), as_of, ttl))
        while len(self._written) > 1:
            remove_folder(self.spark, self._written.pop(0))

    def _replace(self, state: DataFrame) -> None:
        versions = complete_folders(self.spark, self.root)
        following = int(versions[-1].split("-")[1]) + 1 if versions else 1
        # A name of its own keeps the files of an interrupted attempt apart.
        path = f"{self.root}/version-{following:012d}-{uuid.uuid4().hex[:12]}"
        state.select(*FEATURE_HISTORY_COLUMNS).write.parquet(path)
        self._written.append(path)
