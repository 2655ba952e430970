"""One job for each text operator over a folder of tables, with its production settings.

Each takes a session and the folder, and returns one row per document (or piece of a document).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import quality, toxicity
from touchline.llm.context_tree import text_scores
from touchline.llm.decontamination import item_matches
from touchline.llm.exact_duplicates import exact_duplicates
from touchline.llm.importance import importance_draw
from touchline.llm.near_duplicates import near_duplicates
from touchline.llm.packing import pack_sequences
from touchline.llm.periodic_runs import periodic_runs
from touchline.llm.repeated_passages import without_repeated_passages
from touchline.llm.secrets import KINDS, find_secrets
from touchline.llm.text import is_held_out

TOKENIZER = "byte_bpe_50k.json"


def default_tokenizer() -> str:
    """The tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return pack_sequences(_table(spark, root, "documents"), default_tokenizer())


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and which items."""
    found = item_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", names), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def _first_fold(doc_id: Column) -> Column:
    return is_held_out(doc_id, 5, 0)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", _first_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document; one fold in five is held out from learning."""
    scores = toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), lambda i: ~_first_fold(i))
    return _predicted(scores, toxicity.THRESHOLD)


def good_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality of each document; one fold in five is held out from learning."""
    scores = quality.quality_scores(_table(spark, root, "documents"), _table(spark, root, "labels"), lambda i: ~_first_fold(i))
    return _predicted(scores, quality.THRESHOLD)


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of each document under a model of the corpus; one fold in seven is held out from learning."""
    def held_out(doc_id: Column) -> Column:
        return is_held_out(doc_id, 7, 2)

    scores = text_scores(_table(spark, root, "documents"), lambda i: ~held_out(i))
    return scores.withColumn("held_out", held_out(F.col("doc_id")))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return near_duplicates(_table(spark, root, "documents"))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which of several identical documents stays."""
    return exact_duplicates(_table(spark, root, "documents"))


def documents_with_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by kind, and all places as ``kind:start:end``."""
    names = F.array(*(F.lit(name) for name, _ in KINDS), F.lit("entropy"))

    def listed(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])))

    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(k).alias(f"n_{name}") for k, (name, _) in enumerate(KINDS)]
    plain = F.filter("secrets", lambda s: s["kind"] < len(KINDS))
    return find_secrets(_table(spark, root, "documents")).select(
        "doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages that occur elsewhere."""
    found = without_repeated_passages(_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def drawn_documents(spark: SparkSession, root: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark."""
    return importance_draw(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def run_digests(docs: DataFrame) -> DataFrame:
    """Each document's periodic runs: their number, the one with the most repetitions, and digests of all runs and of the collapsed text."""
    def ranked(run: Column) -> Column:  # most repetitions first, then the smallest start and period
        return F.struct((run["length"] / run["period"]).alias("times"), (-run["start"]).alias("a"), (-run["period"]).alias("p"), run["length"].alias("n"))

    found = periodic_runs(docs).withColumn("most", F.array_max(F.transform("runs", ranked)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    start, length, period = -F.col("most.a"), F.col("most.n"), -F.col("most.p")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(listed, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
