"""Training corpus from raw documents: filter by quality, remove duplicates and test items, and pack.

``STAGES`` lists the stages in order. Each is given the documents that the one before it returned, written as
Parquet in between, and all but the last return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.decontamination import decontaminated
from touchline.llm.exact_duplicates import exact_duplicates
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack_sequences
from touchline.llm.quality import THRESHOLD, learn_quality, score_quality
from touchline.llm.queries import default_tokenizer
from touchline.session import materialize


#: Documents that share this part of their distinct shingles, in percent, count as near-duplicates.
NEAR_PERCENT = 80


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in column ``_row``: its id, unless ids are missing or repeated."""
    repeated = docs.groupBy("doc_id").agg(F.count("*").alias("rows")).where("rows > 1 or doc_id is null")
    if repeated.isEmpty():
        return docs.withColumn("_row", F.col("doc_id"))
    return materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")  # written, so that the numbers stay


def _texts(numbered: DataFrame) -> DataFrame:
    """The texts, under the numbers of their rows."""
    return numbered.select(F.col("_row").alias("doc_id"), "text")


def _without(numbered: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents without the rejected rows."""
    return numbered.join(rejected.select(F.col("doc_id").alias("_row")), "_row", "left_anti").drop("_row")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject; it learns from all labels."""
    model = learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), lambda doc_id: doc_id.isNotNull())
    rows = _numbered(docs)
    return _without(rows, score_quality(_texts(rows), model).where(F.col("score") < THRESHOLD))


def exactly_once(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of identical texts."""
    rows = _numbered(docs)
    return _without(rows, exact_duplicates(_texts(rows)).where("not kept"))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    rows = _numbered(docs)
    return _without(rows, near_duplicates(_texts(rows), percent=NEAR_PERCENT).where("not kept"))


def no_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of benchmark items; those that consist mostly of such passages are dropped."""
    return decontaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the remaining documents in training sequences."""
    return pack_sequences(docs, default_tokenizer())


STAGES = [
    ("quality classifier", good_quality),
    ("exact deduplication", exactly_once),
    ("near deduplication", no_near_duplicates),
    ("benchmark decontamination", no_test_items),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
