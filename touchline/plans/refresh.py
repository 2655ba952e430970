"""A stored fact that each refresh brings up to date in place: only parts with a changed row are written again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import Materialized, materialize
from touchline.sources.catalog import files_relation, show_view
from touchline.sources.landing import SchemaDriftError, VersionedTable

#: Part of the rows whose part column is NULL.
NO_PART = "none"


class StoredFact:
    """The fact ``schema.name``, divided by the integer column ``part_by`` and stored below ``location``.

    The files of a part are never changed. A list says which folder holds each part; a refresh writes the changed parts to new folders and then commits
    a new list. Until then readers find the old rows, also when the refresh fails.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str, name: str, keys: list[str], part_by: str) -> None:
        self.spark, self.location, self.schema, self.name = spark, location.rstrip("/"), schema, name
        self.keys, self.part_by = keys, part_by
        self.parts = VersionedTable(spark, f"{self.location}/parts")

    def folders(self) -> dict[str, str]:
        """The folder of each part, and under ``''`` one without rows that keeps the columns."""
        return {} if self.parts.current() is None else {row["part"]: row["folder"] for row in self.parts.read().collect()}

    def refresh(self, rows: DataFrame) -> DataFrame:
        """Let the fact hold ``rows`` from now on, and return what that changed.

        Returns the keys, ``change`` (``inserted``, ``updated`` or ``deleted``) and the row before and after as structs ``was`` and ``now``. The keys
        identify a row, and two NULLs are equal, in keys and in values. Other columns than the stored ones raise ``SchemaDriftError``.
        """
        folders = self.folders()
        stored = self.spark.read.parquet(*folders.values()) if folders else rows.limit(0)
        if stored.dtypes != rows.dtypes:
            raise SchemaDriftError(f"columns {rows.dtypes} differ from the stored {stored.dtypes}")
        fresh = Materialized(rows, "fresh-fact")
        part = F.coalesce(F.col(self.part_by).cast("string"), F.lit(NO_PART))
        changes = materialize(self._changes(stored, fresh.df, part), "fact-changes")
        changed = {row[0] for row in changes.select(F.explode(F.array("was_part", "now_part")).alias("part")).distinct().collect()} - {None}
        if changed or not folders:
            load = f"{self.location}/rows/{self.parts.new_version()}"
            if not folders:
                fresh.df.limit(0).write.parquet(f"{load}/columns")
                folders = {"": f"{load}/columns"}
            parted = fresh.df.withColumn("_part", part).where(F.col("_part").isin(*changed))
            held = {row[0] for row in parted.select("_part").distinct().collect()}  # one row a part
            if held:
                parted.hint("rebalance", "_part").write.partitionBy("_part").parquet(load + "/changed")
            folders = {p: f for p, f in folders.items() if p not in changed} | {p: f"{load}/changed/_part={p}" for p in held}
            self.parts.replace(self.spark.createDataFrame(list(folders.items()), "part string, folder string"))
        fresh.discard()
        show_view(self.spark, self.schema, self.name, " union all ".join(f"select * from {files_relation(f)}" for f in folders.values()))
        return changes.drop("was_part", "now_part")

    def _changes(self, stored: DataFrame, fresh: DataFrame, part) -> DataFrame:
        def side(rows: DataFrame, name: str) -> DataFrame:
            keys = (F.col(k).alias(f"{name}_{k}") for k in self.keys)
            return rows.select(*keys, part.alias(f"{name}_part"), F.struct(*rows.columns).alias(name))

        before, after = side(stored, "was"), side(fresh, "now")
        same = [F.col(f"was_{k}").eqNullSafe(F.col(f"now_{k}")) for k in self.keys]
        change = F.when(F.col("was").isNull(), "inserted").when(F.col("now").isNull(), "deleted").otherwise("updated")
        return before.join(after, same, "full").where(~F.col("was").eqNullSafe(F.col("now"))).select(
            *(F.coalesce(f"was.{k}", f"now.{k}").alias(k) for k in self.keys), change.alias("change"), "was", "now", "was_part", "now_part")
