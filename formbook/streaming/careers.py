"""Streaming aggregation of player career summaries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, posexplode

from formbook.sources.stored import StoredTable
from formbook.streaming.base import StreamJob


class CareerState(StreamJob):
    """Maintain each player's experience and latest points delta, regardless of arrival order.

    Consumes ``player_seasons`` rows. The state per name has a fixed size: the row count, the first
    age and the two latest seasons. The table is partitioned by last season, so a batch of active
    players does not rewrite the rows of retired players.
    """

    def __init__(self, spark: SparkSession, target: str):
        super().__init__(spark, target)
        self.careers = StoredTable(
            spark, f"{target}/careers", split_by="last_season", key=["name"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.fillna(0, ["age", "pts"]).selectExpr(
            "name",
            "1L AS row_count",
            "age AS first_age",
            "array(struct(season, record_id, age, pts)) AS newest",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge_idempotently(
            existing_df: DataFrame, incoming_df: DataFrame
        ) -> DataFrame:
            already_merged_df = existing_df.filter(col("batch_id") == batch_id)
            states_df = existing_df.unionByName(
                incoming_df.join(already_merged_df, "name", "anti")
            )
            return _merge_states(states_df, batch_id)

        self.careers.upsert(
            _merge_states(batch_df, batch_id),
            keys_move=True,
            resolve=merge_idempotently,
        )

    def result(self) -> DataFrame:
        return self.careers.read().drop("newest", "batch_id")


def _merge_states(states_df: DataFrame, batch_id: int) -> DataFrame:
    """Merge partial states into one row per name, tagged with ``batch_id``."""
    return (
        states_df.select("*", posexplode("newest").alias("index", "entry"))
        .groupBy("name", "entry.season")
        .agg(
            expr("sum(if(index = 0, row_count, 0)) AS row_count"),
            F.min("first_age").alias("first_age"),
            F.max("entry").alias("entry"),
        )
        .groupBy("name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.min("first_age").alias("first_age"),
            expr("slice(sort_array(collect_list(entry), false), 1, 2) AS newest"),
        )
        .selectExpr(
            "name",
            "row_count",
            "first_age",
            "newest[0].season AS last_season",
            "newest[0].age - first_age AS experience",
            "get(newest, 1).season AS previous_season",
            "newest[0].pts - get(newest, 1).pts AS delta_pts",
            "newest",
            f"{batch_id}L AS batch_id",
        )
    )
