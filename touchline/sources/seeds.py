"""Typed lookups loaded from small delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

#: Competition overrides: attributes for competitions that games reference but no registry holds.
OVERRIDE_SCHEMA = StructType(
    [
        StructField("competition_id", StringType()),
        StructField("competition_name", StringType()),
        StructField("sub_type", StringType()),
        StructField("competition_type", StringType()),
        StructField("country_id", LongType()),
        StructField("country_name", StringType()),
        StructField("domestic_league_code", StringType()),
        StructField("confederation", StringType()),
    ]
)

WORK_LIST_SCHEMA = StructType([StructField("player_id", IntegerType()), StructField("url", StringType())])


def load_seed(spark: SparkSession, path: str, schema: StructType, header: bool = True) -> DataFrame:
    """A typed lookup from a UTF-8 CSV seed file."""
    return spark.read.schema(schema).options(header=str(header).lower(), multiLine="true", escape='"').csv(path)


def load_work_list(spark: SparkSession, path: str, encoding: str = "UTF-16") -> DataFrame:
    """The headerless enrichment work list ``(player_id int, url)``.

    The file is UTF-16 text of ``player_id,url`` lines; lines with fewer than two
    fields (such as separators or a trailing empty line) are skipped and repeated
    ids stay repeated. UTF-16 needs the whole-file (``multiLine``) reader, without
    which Spark decodes line by line and garbles rows.
    """
    text = StructType([StructField(name, StringType()) for name in ("player_id", "url", "_corrupt_record")])
    rows = (
        spark.read.schema(text)
        .options(header="false", multiLine="true", encoding=encoding, mode="PERMISSIVE")
        .csv(path)
    )
    # a line with too few fields is marked as corrupt, one with an empty address is not
    return rows.where("url is not null or _corrupt_record is null").select(
        F.trim(F.col("player_id")).cast("int").alias("player_id"), F.coalesce("url", F.lit("")).alias("url")
    )
