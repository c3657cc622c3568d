"""Streaming views of the corrections feed. Every job consumes a stream of ``stat_updates`` rows.

A duplicate message can arrive at any time, so jobs that deduplicate messages must keep every
message ID in their state.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_set,
    count,
    count_if,
    expr,
    lit,
)

from formbook.basketball import CATEGORIES, SCORING_INPUTS
from formbook.feed import VERSION_ORDER, updates_to_versions
from formbook.functions.times import seconds_between, utc_day
from formbook.operators.ordering import get_last_rows, top_k
from formbook.operators.scoring import Baseline
from formbook.sources.stored import StoredTable
from formbook.streaming.base import StreamJob, disk_state_store_config

# A message counts as late if it is received more than this many seconds after it was issued.
LATE_AFTER_SECONDS = 3600


class LatestStats(StreamJob):
    """Maintain the latest state of every record in the feed, handling late and duplicate messages.

    The stored table is the only state. Each batch is upserted by keeping the latest message and
    the earliest issue time, which makes the merge idempotent and order-independent.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.records = StoredTable(
            spark, f"{target}/records", split_by="season", key=["record_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "record_id",
            "update_id",
            "is_delete",
            "issued_at",
            "issued_at AS first_issued_at",
            "name",
            "season",
            "team",
            "gp",
            "raw_stats.pts",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.records.upsert(
            _get_latest_states(batch_df),
            keys_move=True,
            resolve=lambda existing_df, incoming_df: _get_latest_states(
                existing_df.unionByName(incoming_df)
            ),
        )

    def result(self) -> DataFrame:
        return self.records.read()


def _get_latest_states(states_df: DataFrame) -> DataFrame:
    min_issued_at = F.min("first_issued_at").alias("earliest")
    latest_df = get_last_rows(states_df, ["record_id"], VERSION_ORDER, min_issued_at)
    return latest_df.withColumn("first_issued_at", col("earliest")).drop("earliest")


class SeasonLeaders(LatestStats):
    """Maintain a scoring leaderboard per season. Corrections can also remove players from it.

    All current records are stored too, since any of them may move up when a leader's points are
    reduced. A batch affects only the seasons it contains and those whose leaderboard includes one
    of its records.
    """

    def __init__(self, spark: SparkSession, target: str, size: int = 10):
        super().__init__(spark, target)
        self.size = size
        self.board = StoredTable(spark, f"{target}/leaderboard", split_by="season")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        super().store(batch_df, batch_id)
        eligible_df = self.records.read().filter("NOT is_delete AND pts IS NOT NULL")
        leaders_df = top_k(eligible_df, ["season"], ["-pts", "record_id"], self.size)
        leaders_df = leaders_df.select("season", "place", "record_id", "name", "pts")

        self.board.create_if_missing(leaders_df.schema)
        affected_df = self.board.read().join(batch_df, "record_id", "semi")
        seasons = self.board.partitions_of(
            affected_df.select("season").union(batch_df.select("season"))
        )
        self.board.replace(seasons, leaders_df.filter(col("season").isin(seasons)))

    def result(self) -> DataFrame:
        return self.board.read()


class ScoredUpdates(StreamJob):
    """Score each incoming stat line once against the static season baselines in ``archive_df``.

    A season missing from the archive falls back to the nearest earlier season. The ``scores`` table
    is partitioned by batch, so a replayed batch overwrites its previous output.
    """

    def __init__(self, spark: SparkSession, target: str, archive_df: DataFrame):
        super().__init__(spark, target)
        self.archive = archive_df.withColumnRenamed("season", "baseline_season")

    def settings(self) -> dict[str, str]:
        return disk_state_store_config(self.spark)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        years = self.archive.agg(collect_set("baseline_season")).first()[0]
        candidate_years = F.filter(
            lit(years).cast("array<int>"), lambda year: year <= col("season")
        )
        updates_df = (
            updates_to_versions(stream_df.filter("NOT is_delete"))
            .select("update_id", "record_id", "season", *SCORING_INPUTS)
            .withColumn("baseline_season", array_max(candidate_years))
        )
        return (
            Baseline(self.archive, ["baseline_season"], CATEGORIES)
            .with_scores(updates_df)
            .select(
                "update_id",
                "record_id",
                "season",
                "baseline_season",
                "z_total",
                "n_total",
            )
            .dropDuplicates(["update_id"])
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.write.parquet(
            f"{self.target}/scores/batch={batch_id}", mode="overwrite"
        )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.target}/scores").drop("batch")


class FeedActivity(StreamJob):
    """Track message volume, deletes and late arrivals by issue day and season.

    Each batch emits only the days that changed, and only their month partitions are rewritten.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.days = StoredTable(
            spark, f"{target}/days", "month", key=["issue_day", "season"]
        )

    def settings(self) -> dict[str, str]:
        return disk_state_store_config(self.spark)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        delay = seconds_between("issued_at", "received_at").alias("delay")
        issue_day = utc_day("issued_at").alias("issue_day")
        return (
            stream_df.select("update_id", issue_day, "season", "is_delete", delay)
            .dropDuplicates(["update_id"])
            .groupBy("issue_day", "season")
            .agg(
                count("*").alias("messages"),
                count_if("is_delete").alias("deletes"),
                count_if(col("delay") > LATE_AFTER_SECONDS).alias("late_messages"),
                F.max("delay").alias("max_delay_seconds"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        month = expr("year(issue_day) * 100 + month(issue_day)")
        self.days.upsert(batch_df.withColumn("month", month))

    def result(self) -> DataFrame:
        return self.days.read().drop("month")
