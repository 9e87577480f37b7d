"""Structured Streaming jobs over arriving deliveries and landed files.

Sources are file streams: delivered match rows (the 40-column raw layout)
or landed files (the ``landing_lines`` layout, one Parquet object per landed
file) appearing in a watched folder.  Every job keeps its progress and state
in a checkpoint folder, so a stopped job resumes where it left off; sinks are
written with ``foreachBatch`` merges that are idempotent, so a micro-batch
replayed after a failure changes nothing.

Results never depend on how rows are split into micro-batches: every job
either keeps the latest delivery per key (a maximum) or adds sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitchlake import schema as S
from pitchlake.functions.columns import season_year, week_start
from pitchlake.operators import results
from pitchlake.operators.current import league_only, played_matches
from pitchlake.operators.seasons import season_aggregates, side_struct, with_season_bounds
from pitchlake.plans import incremental
from pitchlake.sources import landing

LANDING_SCHEMA = "file_name string, landed_at timestamp_ntz, line_no bigint, line string"


# Sources --------------------------------------------------------------------------------------

def delivery_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered match rows arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(S.RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed files arriving in ``folder``, each one Parquet object of its lines."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for a query started with ``trigger(availableNow=True)`` to drain its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, batch_fn, checkpoint: str, mode: str = "update", available_now: bool = True,
           name: str | None = None) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).foreachBatch(batch_fn).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


class _Stages:
    """Folders for the staged rows of micro-batches, inside a query's own checkpoint.

    A new checkpoint so starts without old stages, and a batch replayed after a
    crash finds its own.  The stages of a batch go once a later one begins.
    """

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.root = spark, f"{checkpoint.rstrip('/')}/staged"
        self.made: dict[str, int] = {}

    def folder(self, name: str, batch_id: int) -> str:
        for path, batch in list(self.made.items()):
            if batch < batch_id:
                old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)
                del self.made[path]
        path = f"{self.root}/{name}-{batch_id}"
        if not incremental.path_exists(self.spark, path):  # only what this run makes is ever deleted
            self.made[path] = batch_id
        return path


# Current-state matches ------------------------------------------------------------------------

def current_matches(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch into the current-state match table (latest delivery per key).

    Read the table with ``incremental.read_current``.  Merged partitions are
    staged per micro-batch before they replace the table's, so a batch replayed
    after a crash completes the same replacement.
    """
    stages = _Stages(spark, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.add_latest(spark, batch, table, stage=stages.folder("matches", batch_id))
    return _start(source, merge, checkpoint, "append", available_now, None)


# Live league tables ---------------------------------------------------------------------------

def live_standings(spark: SparkSession, source: DataFrame, competitions: DataFrame, current_table: str,
                   standings_table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """League tables kept current as deliveries arrive; corrections replace earlier versions.

    Each micro-batch is merged into the current-state match table, then the
    league tables of the seasons it touches are recomputed from the current
    matches.  The standings are small (a row per team and season) and are
    written whole.
    """
    stages = _Stages(spark, checkpoint)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.add_latest(spark, batch, current_table, stage=stages.folder("matches", batch_id))
        rows = incremental.read_deliveries(spark, current_table).withColumn("season_year", season_year(S.SEASON))
        # A correction may move a match to another season, but never to another month.  So the seasons of all
        # versions count as touched, and months are read whole before the latest version of a match is picked.
        month, year = F.col(incremental.MONTH), F.col("season_year")
        delivered = incremental.distinct_values(incremental.with_month(batch), incremental.MONTH)
        touched = incremental.distinct_values(rows.where(incremental.one_of(month, delivered)), "season_year")
        months = incremental.distinct_values(rows.where(incremental.one_of(year, touched)), incremental.MONTH)
        played = played_matches(rows.where(incremental.one_of(month, months))).where(incremental.one_of(year, touched))
        fresh = results.league_standings(league_only(played, competitions))
        if incremental.path_exists(spark, standings_table):
            old = spark.read.parquet(standings_table)
            fresh = old.where(~incremental.one_of(year, touched)).unionByName(fresh.select(*old.columns))
        staged = incremental.materialise(fresh, stages.folder("standings", batch_id))
        staged.write.mode("overwrite").parquet(standings_table)
    return _start(source, merge, checkpoint, "append", available_now, None)


# Weekly goals with a lateness rule --------------------------------------------------------------

LATE_AFTER_DAYS = 60


def on_time(max_days: int = LATE_AFTER_DAYS) -> F.Column:
    """A row is on time when it loads at most ``max_days`` days after the start of its match day."""
    limit = F.col(S.DATE).cast("timestamp_ntz") + F.make_dt_interval(F.lit(max_days))
    return F.col(S.LOADED_AT) <= limit


def weekly_goals(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True, max_late_days: int = LATE_AFTER_DAYS) -> StreamingQuery:
    """Rows and goals per Division and Monday-starting week, dropping rows that land too late.

    The running totals live in the streaming state store (one row per
    Division and week, bounded by the calendar).  Each micro-batch writes the
    complete result from that state, so a micro-batch replayed after a crash
    rewrites the whole table from committed state and nothing can be lost
    half-way.
    """
    goals = F.coalesce(F.col(S.HOME_GOALS), F.lit(0)) + F.coalesce(F.col(S.AWAY_GOALS), F.lit(0))
    kept = source.where(on_time(max_late_days)).select(
        S.DIVISION, week_start(S.DATE).alias("week_start"), goals.alias("goals"))
    totals = kept.groupBy(S.DIVISION, "week_start").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("goals").cast("bigint").alias("goals"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table)
    return _start(totals, write, checkpoint, "complete", available_now)


# Team season totals ----------------------------------------------------------------------------

def team_season_stats(spark: SparkSession, source: DataFrame, table: str, checkpoint: str,
                      available_now: bool = True) -> StreamingQuery:
    """Running season totals per Season and team, equal to the batch season table at the end.

    The state store holds one row per Season and team; each micro-batch
    writes the complete table from it (see ``weekly_goals``).
    """
    sides = source.select(S.SEASON, F.inline(F.array(side_struct("home", "team"),
                                                     side_struct("away", "team"))))
    totals = sides.groupBy(S.SEASON, "Team").agg(*season_aggregates())

    def write(batch: DataFrame, batch_id: int) -> None:
        with_season_bounds(batch).select(*S.SEASON_TABLE_COLUMNS).write.mode("overwrite").parquet(table)
    return _start(totals, write, checkpoint, "complete", available_now)


# Landing ingest --------------------------------------------------------------------------------

def landing_ingest(spark: SparkSession, source: DataFrame, raw_folder: str, quarantine_folder: str,
                   checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest landed files as they arrive with the batch parsing and quarantine rules.

    Each micro-batch writes its accepted rows and quarantined lines to a
    folder named by the batch id, replacing it if the batch is replayed, so
    every line is written exactly once across restarts.
    """
    def ingest(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        typed = landing.typed_lines(lines)
        landing.accepted_rows(typed).write.mode("overwrite").parquet(f"{raw_folder}/batch={batch_id}")
        landing.quarantined_lines(typed).write.mode("overwrite").parquet(
            f"{quarantine_folder}/batch={batch_id}")
        landing.rejected_files(lines).write.mode("overwrite").parquet(
            f"{quarantine_folder}_files/batch={batch_id}")
        lines.unpersist()
    return _start(source, ingest, checkpoint, "append", available_now)


def read_batches(spark: SparkSession, folder: str, columns) -> DataFrame:
    """Everything a per-batch sink wrote, without the batch column."""
    return spark.read.parquet(folder).select(*columns)
