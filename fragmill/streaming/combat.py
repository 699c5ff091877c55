"""Streaming tables built from shot, hit, grenade blast and smoke events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    pmod,
    struct,
)

from fragmill.functions.game import (
    TICK_KEY,
    tick_block,
    sum_health_damage,
    is_between_enemies,
)
from fragmill.operators.joins import union_by_name
from fragmill.operators.sequences import runs
from fragmill.rules import SMOKE_RADIUS, TICKS_PER_SECOND, WEAPON_FIRE
from fragmill.runtime import materialize, new_scratch_path
from fragmill.sinks.table import StoredTable
from fragmill.sources.events import filter_events_by_name
from fragmill.streaming.feeds import (
    Feed,
    StreamingTable,
    start_upsert_stream,
    read_or_empty,
    result_path,
)
from fragmill.tables.grenades import (
    get_blast_points,
    find_blasts_in_smokes,
    get_smoke_clouds,
)
from fragmill.tables.shots import ACTION_KEY

FIREFIGHT_GAP_TICKS = 5 * TICKS_PER_SECOND

FIREFIGHT_DDL = "match_key string, first_tick bigint, last_tick bigint, n_hits bigint, damage bigint"


def stream_shot_damage(source: Feed, output_dir: str) -> StreamingTable:
    """Upsert the shots that damaged enemies, whether a shot or its hits arrive first.

    The two streams are unioned and aggregated per player and tick. A stream-stream join would emit
    each hit separately, and Spark cannot aggregate that output without a watermark.
    """
    shots_df = filter_events_by_name(source.stream("event_log"), WEAPON_FIRE).select(
        *ACTION_KEY, struct("seq", "weapon").alias("shot")
    )
    hits_df = (
        source.stream("damages")
        .where(is_between_enemies())
        .select(*TICK_KEY, col("attacker_name").alias("user_name"), "dmg_health")
    )
    damaging_shots_df = (
        union_by_name(shots_df, hits_df)
        .where(col("user_name").isNotNull())
        .groupBy(*ACTION_KEY)
        .agg(
            collect_list("shot").alias("shots"),
            count_if(col("shot").isNull()).alias("n_hits"),
            sum_health_damage().alias("damage_dealt"),
        )
        .where(col("n_hits") > 0)
        .select("*", inline("shots"))
        .select(
            "match_key", "seq", "tick", "user_name", "weapon", "n_hits", "damage_dealt"
        )
    )
    return start_upsert_stream(
        source, damaging_shots_df, ["match_key", "seq"], output_dir
    )


def stream_smoke_pops(
    source: Feed, output_dir: str, radius: float = SMOKE_RADIUS
) -> StreamingTable:
    """Append a row for each blast and active smoke it detonated in, once both have arrived."""
    blasts_df = get_blast_points(source.stream("event_log"))
    smokes_df = get_smoke_clouds(source.stream("smokes"))
    pops_df = find_blasts_in_smokes(blasts_df, smokes_df, radius).select(
        "match_key",
        col("seq").alias("blast_seq"),
        "smoke_seq",
        "tick",
        col("user_name").alias("thrower_name"),
        (col("tick") - col("start_tick")).alias("smoke_age"),
    )
    path = result_path(output_dir)
    query = source.start(
        pops_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return StreamingTable(
        query, lambda: source.spark.read.schema(pops_df.schema).parquet(path)
    )


def stream_firefights(
    source: Feed, output_dir: str, gap_ticks: int = FIREFIGHT_GAP_TICKS
) -> StreamingTable:
    """Sessionize each match's enemy hits into firefights, split at gaps of at least `gap_ticks`.

    The state is one aggregate per slot, a tumbling window of `gap_ticks` whose hits always belong
    to the same firefight. Each micro-batch upserts the slots it changed and re-sessionizes the
    affected matches, so a late hit can merge two firefights and a match's last firefight needs no
    timeout. Spark's session windows support neither and would process a whole match in one task.
    """
    slots_df = (
        source.stream("damages")
        .where(is_between_enemies())
        .groupBy(
            "match_key", (col("tick") - pmod("tick", lit(gap_ticks))).alias("slot")
        )
        .agg(
            F.min("tick").alias("first"),
            F.max("tick").alias("last"),
            count("*").alias("n_hits"),
            sum_health_damage().alias("damage"),
        )
    )
    slots_table = StoredTable(source.spark, f"{output_dir}/slots")
    firefights_table = StoredTable(source.spark, result_path(output_dir))

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        changed_df = materialize(batch_df, "changed-slots", source.spark)
        source.upsert(slots_table, changed_df, ["match_key", "slot"])
        firefights_df = (
            slots_table.read(matches=changed_df)
            .withColumn("block", tick_block("first"))
            .transform(
                runs,
                ["match_key"],
                "block",
                ["n_hits", "damage"],
                max_gap=gap_ticks - 1,
            )
            .withColumnsRenamed({"first": "first_tick", "last": "last_tick"})
        )
        source.upsert(firefights_table, firefights_df)

    query = source.start(
        slots_df.writeStream.outputMode("update").foreachBatch(upsert_batch), output_dir
    )
    return StreamingTable(query, lambda: read_or_empty(firefights_table, FIREFIGHT_DDL))


def query_stream_shot_damage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the shots that damaged enemies, matched from the shot and hit streams."""
    return stream_shot_damage(
        Feed(spark, input_dir), new_scratch_path(spark, "shot-damage")
    ).result()


def query_stream_smoke_pops(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return HE grenades that detonated in active smokes, from the event and smoke streams."""
    return stream_smoke_pops(
        Feed(spark, input_dir), new_scratch_path(spark, "smoke-pops")
    ).result()


def query_stream_firefights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sessionize the hit stream into firefights separated by inactivity gaps."""
    return stream_firefights(
        Feed(spark, input_dir), new_scratch_path(spark, "firefights")
    ).result()
