"""Every past state of a registry whose deliveries hold only the current one.

Each delivery adds the rows that changed since the one before, and a mark for each key that is gone. Rows are never rewritten, so the work of
storing a delivery does not grow with the history's size on disk, and a failed delivery adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.sources.landing import VersionedTable


class RegistryHistory:
    """History of the registry keyed by ``key``, stored below ``location``."""

    def __init__(self, spark: SparkSession, location: str, key: str) -> None:
        self.spark, self.key = spark, key
        self.table = VersionedTable(spark, location)

    def _states(self) -> DataFrame | None:
        """All committed changes as ``(key, valid_from, state)`` with the date of the next one; ``state`` is NULL from when the key is gone."""
        log = self.table.log()
        if log is None:
            return None
        paths = [self.table.version_path(entry.asDict()) for entry in log.select("version").collect()]  # one a delivery
        later = Window.partitionBy(self.key).orderBy("valid_from")
        return self.spark.read.parquet(*paths).withColumn("valid_to", F.lead("valid_from").over(later))

    def add(self, rows: DataFrame, delivered: dt.date) -> int:
        """Add the delivery of day ``delivered`` and return how many keys changed.

        Values compare as they are, NULL and ``''`` being different. Of several rows with one key the greatest counts, and rows without a key are left
        out. Adding the latest delivery again changes nothing; an older one, or another of the same day, raises ``ValueError``.
        """
        others = [c for c in rows.columns if c != self.key]
        now = rows.where(F.col(self.key).isNotNull()).groupBy(self.key).agg(F.max(F.struct(*others)).alias("state"))
        states, latest = self._states(), self.table.current()
        if states is None:
            return self.table.replace(now.select(self.key, F.lit(delivered).alias("valid_from"), "state"), str(delivered))["row_count"]
        before = states.where("valid_to is null and state is not null").select(self.key, F.col("state").alias("was"))
        changed = before.join(now, self.key, "full").where(~F.col("state").eqNullSafe(F.col("was"))).select(
            self.key, F.lit(delivered).alias("valid_from"), "state")
        last = dt.date.fromisoformat(latest["comment"])
        if delivered < last or (delivered == last and not changed.isEmpty()):
            raise ValueError(f"the history already holds the delivery of {last}")
        return self.table.replace(changed, str(delivered))["row_count"] if delivered > last else 0

    def read(self) -> DataFrame:
        """``(key, valid_from, valid_to, ...)``: one row for each key and unbroken run of deliveries with the same values.

        The rows with ``valid_from <= d`` and ``valid_to`` later than ``d`` or NULL are the registry of day ``d``.
        """
        return self._states().where("state is not null").select(self.key, "valid_from", "valid_to", "state.*")
