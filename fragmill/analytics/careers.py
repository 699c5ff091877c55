"""Team and player account history. Matches are ordered by file date, then by match key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from fragmill.analytics.results import (
    unpivot_scores_by_team,
    compute_match_scores,
    read_attributed_rounds,
)
from fragmill.functions.game import is_non_empty, is_side, coalesce_zero
from fragmill.operators.groups import most_frequent
from fragmill.operators.joins import lookup
from fragmill.operators.sequences import (
    ROWS_PER_BLOCK,
    RangeBlocks,
    events_to_spans,
    running,
    runs,
    split_into_range_blocks,
)
from fragmill.runtime import materialize
from fragmill.sources.manifest import get_match_dates
from fragmill.sources.telemetry import read_table, read_tables

FORM_MATCHES = 10

# 2^14 registers per sketch give a standard error of 0.8%.
SKETCH_BITS = 14


def build_match_schedule(
    manifest: DataFrame, matches_per_block: int = ROWS_PER_BLOCK
) -> RangeBlocks:
    """Order the manifest's matches by date, in range blocks that spread long histories over tasks."""
    return split_into_range_blocks(
        get_match_dates(manifest), ["date", "match_key"], matches_per_block
    )


def team_form(
    attributed_rounds: DataFrame, schedule: RangeBlocks, n_recent: int = FORM_MATCHES
) -> DataFrame:
    """Compute each team's last `n_recent` results and head-to-head record before every match.

    Recent wins are the team's current running total minus its total `n_recent` matches earlier.
    """
    appearances = materialize(
        unpivot_scores_by_team(
            compute_match_scores(attributed_rounds).join(schedule.rows, "match_key")
        ).select(
            *schedule.rows.columns,
            "team",
            "opponent",
            (col("rounds_won") > col("rounds_lost")).alias("won"),
        ),
        "appearances",
    )
    team_history = _with_prior_record(
        appearances, ["team"], "matches_before", "wins_before"
    )
    lagged_wins = team_history.select(
        "team",
        (col("matches_before") + n_recent).alias("matches_before"),
        col("wins_before").alias("wins_long_before"),
    )
    return (
        _with_prior_record(
            team_history, ["team", "opponent"], "prior_meetings", "prior_wins"
        )
        .join(lagged_wins, ["team", "matches_before"], "left")
        .select(
            "match_key",
            "team",
            "opponent",
            "date",
            "won",
            least("matches_before", lit(n_recent)).alias("recent_matches"),
            (col("wins_before") - coalesce_zero("wins_long_before")).alias(
                "recent_wins"
            ),
            "prior_meetings",
            "prior_wins",
        )
    )


def _with_prior_record(
    appearances: DataFrame, keys: list[str], matches_col: str, wins_col: str
) -> DataFrame:
    """Add running counts of matches and wins per `keys`, excluding the current match."""
    win_flag = col("won").cast("int")
    running_totals = running(
        appearances,
        keys,
        ["position"],
        "block",
        F.sum,
        **{matches_col: lit(1), wins_col: win_flag},
    )
    return running_totals.withColumns(
        {matches_col: col(matches_col) - 1, wins_col: col(wins_col) - win_flag}
    )


def filter_active_players(ticks: DataFrame) -> DataFrame:
    """Keep snapshots with a non-null `steamid` and a playing side, which excludes spectators."""
    return ticks.where(col("steamid").isNotNull() & is_side("side"))


def roster_history(ticks: DataFrame, schedule: RangeBlocks) -> DataFrame:
    """Build each account's team history, with one row per spell (consecutive matches for a team).

    A spell is valid until the next one starts. An account's team in a match is its most frequent
    clan name in that match.
    """
    member_snapshots = filter_active_players(ticks).where(
        is_non_empty("team_clan_name")
    )
    player_teams = most_frequent(
        member_snapshots, ["match_key", "steamid"], "team_clan_name"
    )
    appearances = events_to_spans(
        player_teams.join(schedule.rows, "match_key"), "position"
    ).withColumns({"team": col("team_clan_name"), "n_matches": lit(1)})
    spells = runs(appearances, ["steamid"], "block", ["n_matches"], labels=["team"])
    start_dates = schedule.rows.select(
        col("position").alias("first"), "block", col("date").alias("valid_from")
    )
    dated_spells = materialize(spells.join(start_dates, "first"), "spells")
    numbered_spells = running(
        dated_spells, ["steamid"], ["first"], "block", F.sum, spell=lit(1)
    )
    end_dates = numbered_spells.select(
        "steamid",
        (col("spell") - 1).alias("spell"),
        col("valid_from").alias("valid_to"),
    )
    return numbered_spells.join(end_dates, ["steamid", "spell"], "left").select(
        "steamid",
        col("spell").cast("int"),
        "team",
        "n_matches",
        "valid_from",
        "valid_to",
    )


def approx_active_players(ticks: DataFrame, manifest: DataFrame) -> DataFrame:
    """Count matches per month and estimate monthly and cumulative distinct active accounts.

    Each month is aggregated into one HyperLogLog sketch, so the cumulative union window only
    processes one row per month.
    """
    match_months = get_match_dates(manifest).select(
        "match_key", col("date").cast("date").cast("string").substr(1, 7).alias("month")
    )
    match_sketches = (
        filter_active_players(ticks)
        .select("match_key", "steamid")
        .distinct()
        .groupBy("match_key")
        .agg(hll_sketch_agg("steamid", SKETCH_BITS).alias("accounts"))
    )
    monthly_sketches = (
        lookup(match_sketches, match_months, ["match_key"])
        .groupBy("month")
        .agg(count("*").alias("n_matches"), hll_union_agg("accounts").alias("accounts"))
    )
    cumulative_sketch = hll_union_agg("accounts").over(Window.orderBy("month"))
    return monthly_sketches.select(
        "month",
        "n_matches",
        hll_sketch_estimate("accounts").alias("active_players"),
        hll_sketch_estimate(cumulative_sketch).alias("players_to_date"),
    )


def query_team_form(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each team's recent form and head-to-head record before every match."""
    schedule = build_match_schedule(read_table(spark, input_dir, "manifest"))
    return team_form(read_attributed_rounds(spark, input_dir), schedule)


def query_roster_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each player account's team history with validity date ranges."""
    ticks, manifest = read_tables(spark, input_dir, "ticks", "manifest")
    return roster_history(ticks, build_match_schedule(manifest))


def query_approx_active_players(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return approximate monthly and cumulative counts of active player accounts."""
    return approx_active_players(*read_tables(spark, input_dir, "ticks", "manifest"))
