"""Build the warehouse's eleven fact tables from raw telemetry."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame

from fragmill.functions.names import quote_identifiers
from fragmill.rules import HALF_LENGTH, SMOKE_RADIUS, TEAM_SIZE
from fragmill.runtime import materialize, memoize
from fragmill.sinks.bundles import TableBundle, LazyTableBundle
from fragmill.sources.events import AIM_PROPERTIES
from fragmill.sources.schemas import SCHEMAS
from fragmill.sources.telemetry import Telemetry, downcast_equipment
from fragmill.tables.cleaning import DROPPED_COLUMNS, drop_columns
from fragmill.tables.grenades import get_detonations, flashbangs, he_grenades
from fragmill.tables.kills import entry_kills, game_state
from fragmill.tables.matches import with_match_id
from fragmill.tables.rounds import enriched_rounds
from fragmill.tables.shots import opponent_damage, shots

MATCH_ID_INPUT_TABLES = ("rounds", "event_log", *DROPPED_COLUMNS)

# Columns a load needs from the raw tables that it does not read in full.
REQUIRED_COLUMNS = {
    "ticks": (
        "seq",
        "round_num",
        "tick",
        "side",
        "team_clan_name",
        "current_equip_value",
    ),
    "player_state": ("tick", "name", "team_name", *AIM_PROPERTIES),
}

# Columns needed to derive other tables before being dropped.
DEFERRED_DROP_COLUMNS = {"kills": ("attacker_side", "victim_side")}


@dataclass(frozen=True)
class LoadSettings:
    """Configuration for building the warehouse tables.

    `dropped_columns` overrides the default list of columns to drop for each event table it names.
    """

    half_length: int = HALF_LENGTH
    team_size: int = TEAM_SIZE
    smoke_radius: float = SMOKE_RADIUS
    dropped_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = sorted(set(self.dropped_columns) - set(DROPPED_COLUMNS))
        if unknown:
            raise ValueError(
                f"Columns can be dropped from {list(DROPPED_COLUMNS)}, not {unknown}"
            )

    @property
    def optional_columns(self) -> dict[str, set[str]]:
        """Columns that may be missing from the telemetry, in which case they are stored as nulls.

        A column that is declared only so that it can be dropped is required only if it appears in
        the active drop list.
        """
        return {
            table: set(DROPPED_COLUMNS[table])
            - {*map(str.lower, dropped), *DEFERRED_DROP_COLUMNS.get(table, ())}
            for table, dropped in self.dropped_columns.items()
        }

    def required_columns(self, table: str) -> list[str]:
        """Return the raw table's columns that the warehouse tables keep, derive from or drop."""
        used = REQUIRED_COLUMNS.get(table, SCHEMAS[table].names)
        dropped = map(str.lower, self.dropped_columns.get(table, ()))
        return sorted({*used, *dropped} - self.optional_columns.get(table, set()))


DEFAULT_SETTINGS = LoadSettings()


def filter_accepted_inputs(raw: Telemetry, accepted: DataFrame) -> Telemetry:
    """Filter the raw tables that supply fact rows to `accepted` matches and add `match_id`.

    The remaining tables are used only for lookups, in steps that cannot fail on any value. Bad data
    in other matches therefore cannot fail a load, and the largest tables avoid an extra shuffle.
    """
    return {name: with_match_id(raw[name], accepted) for name in MATCH_ID_INPUT_TABLES}


def build_fact_tables(
    raw: Telemetry,
    clan_sides: DataFrame,
    accepted: DataFrame,
    settings: LoadSettings = DEFAULT_SETTINGS,
) -> TableBundle:
    """Build every table except `matches` for the `accepted` matches, with `match_id` last.

    Intermediates shared by several tables are materialized once, on first use: the filtered rounds,
    plus the hits and detonations, which require shuffling a large state table. Kills are not
    materialized: the table is so wide that re-reading a few columns is cheaper than copying it.
    """

    def materialize_lazily(build: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
        return memoize(lambda: materialize(build(), "shared-rows"))

    def with_id_last(build: Callable[[], DataFrame]) -> DataFrame:
        df = build()
        return df.select(*quote_identifiers(df.drop("match_id").columns), "match_id")

    def clean_table(name: str) -> DataFrame:
        return drop_columns(inputs[name], name, settings.dropped_columns.get(name))

    inputs = filter_accepted_inputs(raw, accepted)
    events = inputs["event_log"]
    players = raw["player_state"]
    world = raw["world_state"]
    ticks = downcast_equipment(raw["ticks"])
    smokes = inputs["smokes"]
    rounds = materialize_lazily(lambda: inputs["rounds"])
    kills = inputs["kills"]
    damage = materialize_lazily(lambda: opponent_damage(events, players))
    detonations = materialize_lazily(lambda: get_detonations(events, world))
    builders = {
        "rounds": lambda: enriched_rounds(
            rounds(), ticks, raw["event_log"], clan_sides, settings.half_length
        ),
        "game_state": lambda: game_state(rounds(), kills, settings.team_size),
        "entry_kills": lambda: entry_kills(kills, rounds()),
        "shots": lambda: shots(events, players, world, damage()),
        "he_grenades": lambda: he_grenades(
            detonations(), damage(), smokes, settings.smoke_radius
        ),
        "flashbangs": lambda: flashbangs(detonations()),
        **{name: partial(clean_table, name) for name in DROPPED_COLUMNS},
    }
    return LazyTableBundle(
        {name: partial(with_id_last, build) for name, build in builders.items()}
    )
