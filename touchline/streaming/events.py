"""Structured Streaming jobs over the event log and the games.

Each job reads its source folder as a file stream (new files are new micro-batches),
keeps its state and progress in a checkpoint folder, and can be stopped and started
again at any point: the checkpoint records which files were read and the state
after the last committed batch, and the sinks are idempotent per batch.

* :func:`stream_events_to_fact` appends each distinct event once to a Parquet sink
  (the file sink's commit log makes the writes exactly-once).
* :func:`live_match_scores` keeps a running goal tally per game and side.
* :func:`stream_team_points` keeps running points per team from source scores.

The two aggregates run in update mode: each micro-batch appends only the keys whose
totals changed, tagged with the batch id, and :func:`read_latest` takes each key's
newest row, so a batch never rewrites the whole result.

Repeated events are dropped with ``dropDuplicates`` on the event id and no
watermark, because an event may be repeated arbitrarily late; the state therefore
holds one key per event id (RocksDB keeps it on disk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from touchline.operators import facts, staging

GAME_EVENT_COLUMNS = [
    "game_event_id", "date", "game_id", "minute", "type", "club_id", "club_name", "player_id", "description",
    "player_in_id", "player_assist_id",
]
GAME_COLUMNS = [
    "game_id", "competition_id", "season", "round", "date", "home_club_id", "away_club_id", "home_club_goals",
    "away_club_goals", "home_club_position", "away_club_position", "home_club_manager_name",
    "away_club_manager_name", "stadium", "attendance", "referee", "url", "home_club_formation",
    "away_club_formation", "home_club_name", "away_club_name", "aggregate", "competition_type",
]


def text_schema(columns: list[str]) -> StructType:
    """All-text schema of a raw table."""
    return StructType([StructField(c, StringType()) for c in columns])


def _stream_path(source: str) -> str:
    """``source`` as a file-stream path: a folder as is, a single file as a one-file glob.

    The file stream source treats a plain path as the folder to watch, so a lone
    Parquet file is named through a character class that matches only itself.
    """
    from pyarrow import fs

    from touchline.sources.files import _filesystem

    filesystem, inner = _filesystem(source)
    if filesystem.get_file_info(inner).type != fs.FileType.File:
        return source
    head, name = source.rstrip("/").rsplit("/", 1)
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_stream(spark: SparkSession, source: str, columns: list[str], files_per_batch: int | None = None) -> DataFrame:
    """A raw Parquet table (a folder of files, or one file) read as a stream, oldest files first."""
    reader = spark.readStream.schema(text_schema(columns)).option("latestFirst", "false")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(_stream_path(source))


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than on the JVM heap."""
    spark.conf.set(
        "spark.sql.streaming.stateStore.providerClass",
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    )


def distinct_events(events: DataFrame) -> DataFrame:
    """Staged events, each event id once however late its repeat arrives."""
    return facts.fct_game_events(staging.stg_game_events(events)).dropDuplicates(["game_event_id"])


def stream_events_to_fact(
    spark: SparkSession, source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the job that appends each distinct staged event once to the Parquet ``sink``."""
    use_rocksdb_state(spark)
    events = distinct_events(read_stream(spark, source, GAME_EVENT_COLUMNS, files_per_batch))
    return (
        events.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _changes_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # update output mode: each batch carries only the keys whose totals changed.
        # Rows are appended with their batch id; a batch replayed after a restart
        # appends the same rows again, which readers collapse.
        batch.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("append").parquet(sink)

    return write


def read_latest(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """Current result of an update-mode sink: for each key, its row from the latest batch."""
    changes = spark.read.parquet(sink)
    values = [c for c in changes.columns if c not in keys and c != "_batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "_batch").alias("_row"))
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])


def live_match_scores(
    spark: SparkSession, events_source: str, games: DataFrame, sink: str, checkpoint: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the running goal tally per game and side.

    Goal events (type exactly ``Goals``, each event id once) join the static games
    on the integer game id; a goal counts for the home or away side when its team id
    equals that side's club id, otherwise as ``other_goals``. Events of unknown games
    drop out in the join.
    """
    use_rocksdb_state(spark)
    events = facts.fct_game_events(staging.stg_game_events(
        read_stream(spark, events_source, GAME_EVENT_COLUMNS, files_per_batch)))
    # only goals enter the state that finds repeats
    goals = events.where(F.col("event_type") == "Goals").select("game_event_id", "game_id", "team_id").dropDuplicates(
        ["game_event_id"])
    sides = staging.stg_games(games).select("game_id", "home_club_id", "away_club_id")
    joined = goals.select(F.col("game_id").cast("int").alias("game_id"), "team_id").join(sides, "game_id")
    team = F.col("team_id").try_cast("int")
    home = F.coalesce(team == F.col("home_club_id"), F.lit(False))
    away = F.coalesce(team == F.col("away_club_id"), F.lit(False))
    tally = joined.groupBy("game_id").agg(
        F.count_if(home).alias("home_goals"),
        F.count_if(away).alias("away_goals"),
        F.count_if(~home & ~away).alias("other_goals"),
    )
    return (
        tally.writeStream.outputMode("update")
        .foreachBatch(_changes_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def stream_team_points(
    spark: SparkSession, games_source: str, sink: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start the running points table per team from games with both source goals."""
    use_rocksdb_state(spark)
    games = staging.stg_games(read_stream(spark, games_source, GAME_COLUMNS, files_per_batch))
    scored = games.where(F.col("home_club_goals").isNotNull() & F.col("away_club_goals").isNotNull())
    h, a = F.col("home_club_goals"), F.col("away_club_goals")

    def side(team: str, own, other):
        points = F.when(own > other, F.lit(3)).when(own == other, F.lit(1)).otherwise(F.lit(0))
        return F.struct(F.col(team).alias("team_id"), points.alias("points"))

    per_team = scored.select(F.inline(F.array(side("home_club_id", h, a), side("away_club_id", a, h))))
    points = (
        per_team.where(F.col("team_id").isNotNull())
        .groupBy("team_id")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("points").cast("bigint").alias("points"))
    )
    return (
        points.writeStream.outputMode("update")
        .foreachBatch(_changes_writer(sink))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` run has consumed everything, then raise its error if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
