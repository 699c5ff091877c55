"""Recording validation and match id assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    explode,
    format_string,
    lit,
    regexp_replace,
    size,
    substring_index,
    when,
)

from fragmill.functions.game import coalesce_zero
from fragmill.operators.joins import lookup
from fragmill.sources.manifest import find_recordings
from fragmill.sources.telemetry import read_table, read_tables
from fragmill.tables.teams import aggregate_clan_sides, summarise_matches

MATCH_COLUMNS = (
    "match_key",
    "match_id",
    "tournament_id",
    "date",
    "team1",
    "team2",
    "map_name",
)

# A match id is a fixture (tournament, map and the two teams) followed by a serial number.
FIXTURE_FORMAT = "%s-%s-%s-vs-%s"
MATCH_ID_FORMAT = "%s-%04d"


def validate_recordings(
    recordings: DataFrame, headers: DataFrame, clan_sides: DataFrame
) -> DataFrame:
    """Add each recording's map, teams and rejection `reasons` (empty if it is valid).

    Validation failures are returned as data rather than raised, so one invalid recording never
    blocks the others.
    """
    rejection_rules = {
        "fewer_than_two_teams": col("team2").isNull(),
        "missing_map_name": col("map_name").isNull(),
        "equip_value_overflow": col("equip_overflow"),
    }
    reasons = array(
        *(when(condition, reason) for reason, condition in rejection_rules.items())
    )
    return (
        recordings.join(headers.select("match_key", "map_name"), "match_key", "left")
        .join(summarise_matches(clan_sides), "match_key", "left")
        .withColumn("reasons", array_compact(reasons))
        .drop("equip_overflow")
    )


def explode_rejections(validated_recordings: DataFrame) -> DataFrame:
    """Return one row per rejected recording and `reason`."""
    return validated_recordings.select("match_key", explode("reasons").alias("reason"))


def matches(
    validated_recordings: DataFrame, existing_ids: DataFrame | None = None
) -> DataFrame:
    """Build the match dimension: one row per accepted recording, with a unique `match_id`.

    Recordings are numbered by date and key within each fixture, so the ids are deterministic.
    `existing_ids` (`match_key`, `match_id`) holds the ids assigned by earlier loads: these are
    preserved, and numbering continues after them. Serial numbers are expected to fit in four
    digits, which also keeps each window partition small; past 9999 they extend to five.
    """
    fixture = format_string(
        FIXTURE_FORMAT, "tournament_id", "map_name", "team1", "team2"
    )
    accepted = validated_recordings.where(size("reasons") == 0).withColumn(
        "fixture", fixture
    )
    if existing_ids is None:
        with_last_serial = accepted.withColumns(
            {"match_id": lit(None), "last_serial": lit(0)}
        )
    else:
        with_existing_ids = accepted.join(existing_ids, "match_key", "left")
        with_last_serial = with_existing_ids.join(
            _get_max_serials(existing_ids), "fixture", "left"
        )

    fixture_window = Window.partitionBy("fixture").orderBy("date", "match_key")
    serial = coalesce_zero("last_serial") + count_if(col("match_id").isNull()).over(
        fixture_window
    )
    match_id = coalesce("match_id", format_string(MATCH_ID_FORMAT, "fixture", serial))
    return with_last_serial.withColumn("match_id", match_id).select(*MATCH_COLUMNS)


def _get_max_serials(existing_ids: DataFrame) -> DataFrame:
    fixture = regexp_replace("match_id", r"-[0-9]+\z", "")
    serial = substring_index("match_id", "-", -1).cast("long")
    return existing_ids.groupBy(fixture.alias("fixture")).agg(
        F.max(serial).alias("last_serial")
    )


def with_match_id(df: DataFrame, accepted_matches: DataFrame) -> DataFrame:
    """Add `match_id` as the last column, dropping the rows of matches that have no id."""
    return lookup(df, accepted_matches.select("match_key", "match_id"), ["match_key"])


def with_map_name(df: DataFrame, headers: DataFrame, how: str = "inner") -> DataFrame:
    """Add `map_name`. Rows of matches without a map name are dropped unless `how` is `left`."""
    map_names = headers.where(col("map_name").isNotNull()).select(
        "match_key", "map_name"
    )
    return lookup(df, map_names, ["match_key"], how)


def read_validated_recordings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Run `validate_recordings` on every recording in a telemetry directory's manifest."""
    manifest, headers, ticks = read_tables(
        spark, input_dir, "manifest", "headers", "ticks"
    )
    return validate_recordings(
        find_recordings(manifest), headers, aggregate_clan_sides(ticks)
    )


def query_matches(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the id, tournament, date, teams and map of every accepted recording."""
    return matches(read_validated_recordings(spark, input_dir))


def query_match_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the warehouse `match_id` of each accepted recording."""
    return query_matches(spark, input_dir).select("match_key", "match_id")


def query_stamp_match_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the rounds of accepted recordings with `match_id` added."""
    return with_match_id(
        read_table(spark, input_dir, "rounds"), query_matches(spark, input_dir)
    )
