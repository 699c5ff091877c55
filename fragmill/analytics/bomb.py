"""Bomb analytics: carrier statistics and post-plant round outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lead, struct

from fragmill.functions.game import ROUND_KEY
from fragmill.rules import CT, T
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.matches import with_map_name
from fragmill.tables.rounds import with_bomb_site


def post_plant_outcomes(
    rounds: DataFrame, event_log: DataFrame, headers: DataFrame
) -> DataFrame:
    """Aggregate plants, round outcomes and mean time to plant by map and corrected bomb site."""
    plants = with_bomb_site(rounds.where(col("bomb_plant").isNotNull()), event_log)
    return (
        with_map_name(plants, headers, "left")
        .groupBy("map_name", "bomb_site")
        .agg(
            count("*").alias("n_plants"),
            count_if(col("winner") == T).alias("t_wins"),
            count_if(col("winner") == CT).alias("ct_wins"),
            count_if(col("reason") == "bomb_defused").alias("n_defused"),
            count_if(col("reason") == "bomb_exploded").alias("n_exploded"),
            avg(col("bomb_plant") - col("freeze_end")).alias("mean_ticks_to_plant"),
        )
    )


def bomb_carriers(bomb_events: DataFrame) -> DataFrame:
    """Aggregate bomb carry counts, outcomes and total duration per player.

    A carry is a pickup immediately followed, in the same round, by that player's drop or plant.
    """
    round_window = Window.partitionBy(*ROUND_KEY).orderBy("tick", "seq")
    next_event = col("next.event_name")
    return (
        bomb_events.where(col("round_num").isNotNull())
        .withColumn(
            "next", lead(struct("event_name", "name", "tick")).over(round_window)
        )
        .where((col("event_name") == "pickup") & next_event.isin("drop", "plant"))
        .where(col("next.name") == col("name"))
        .groupBy("name")
        .agg(
            count("*").alias("n_carries"),
            count_if(next_event == "plant").alias("n_planted"),
            count_if(next_event == "drop").alias("n_dropped"),
            F.sum(col("next.tick") - col("tick")).alias("carried_ticks"),
        )
    )


def query_post_plant_outcomes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return plant counts, time to plant and round outcomes by map and bomb site."""
    return post_plant_outcomes(
        *read_tables(spark, input_dir, "rounds", "event_log", "headers")
    )


def query_bomb_carriers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each player's bomb carries, total carry time, and resulting plants and drops."""
    return bomb_carriers(read_table(spark, input_dir, "bomb_events"))
