"""Player identity resolution across name changes and shared accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct

from fragmill.functions.game import is_non_empty
from fragmill.operators.components import find_connected_components
from fragmill.operators.joins import lookup
from fragmill.runtime import materialize
from fragmill.sources.telemetry import read_table


def resolve_player_identities(ticks: DataFrame) -> DataFrame:
    """Assign one `identity_id` to all (account, name) pairs transitively linked by either field.

    Accounts that share a name are each linked to their minimum `steamid` rather than pairwise, so
    the number of edges grows linearly with the number of accounts per name.
    """
    valid_ticks = ticks.where(col("steamid").isNotNull() & is_non_empty("name"))
    aliases = materialize(valid_ticks.select("steamid", "name").distinct(), "aliases")
    min_ids = aliases.groupBy("name").agg(F.min("steamid").alias("least_user"))
    roots = find_connected_components(
        lookup(aliases, min_ids, ["name"]), "steamid", "least_user"
    )
    resolved = lookup(
        aliases, roots.toDF("steamid", "root"), ["steamid"], "left"
    ).select("steamid", "name", coalesce("root", "steamid").alias("identity_id"))
    identity_counts = resolved.groupBy("identity_id").agg(
        count_distinct("steamid").alias("n_accounts"),
        count_distinct("name").alias("n_names"),
    )
    return lookup(resolved, identity_counts, ["identity_id"])


def query_player_identities(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return player names and accounts linked across name changes and shared accounts."""
    return resolve_player_identities(read_table(spark, input_dir, "ticks"))
