"""Profile of landed all-text tables: gaps, distinct values and the narrowest type of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Types from narrow to wide, with the condition that a value fits. The cast checks what the pattern leaves open: the range of an integer
#: and whether a day exists.
TYPE_RULES = {
    "integer": r"value rlike '^-?[0-9]+\\z' and try_cast(value as int) is not null",
    "decimal": r"value rlike '^-?[0-9]+(\\.[0-9]+)?\\z'",
    "date": r"value rlike '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?\\z' and try_cast(substr(value, 1, 10) as date) is not null",
    "text": "true",
}


def column_profiles(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of ``tables``, also of empty tables.

    Returns ``(table_name, column_name, row_count, null_count, empty_count, distinct_count, narrowest_type)``. NULL and ``''`` are counted apart and
    concern neither the distinct values nor the type; a column without other values has no type. Each table is scanned once. Equal values are
    counted before the shuffle, and each distinct value is tested once.
    """
    def values(name: str, rows: DataFrame) -> DataFrame:
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in rows.columns))
        return rows.select(F.lit(name).alias("table_name"), F.inline(cells))

    counted = reduce(DataFrame.unionByName, (values(name, rows) for name, rows in tables.items())).groupBy(
        "table_name", "column_name", "value").agg(F.count("*").alias("n"))
    filled = F.coalesce(F.col("value") != "", F.lit(False))
    fits = [F.bool_and(F.when(filled, F.expr(rule))).alias(f"fits_{kind}") for kind, rule in TYPE_RULES.items()]
    profiles = counted.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("row_count"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("null_count"),
        F.sum(F.when(F.col("value") == "", F.col("n"))).alias("empty_count"), F.count_if(filled).alias("distinct_count"), *fits)
    columns = spark.createDataFrame([(name, c) for name, rows in tables.items() for c in rows.columns], "table_name string, column_name string")
    narrowest = F.coalesce(*(F.when(F.col(f"fits_{kind}"), F.lit(kind)) for kind in TYPE_RULES))
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "empty_count", "distinct_count"))
    return columns.join(profiles, ["table_name", "column_name"], "left").select("table_name", "column_name", *counts, narrowest.alias("narrowest_type"))
