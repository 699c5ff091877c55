"""The command line: one subcommand for each job."""

from __future__ import annotations

import inspect
import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from fragmill.catalog import named_queries
from fragmill.models import places, shot_hits, styles
from fragmill.models import win_probability as wins
from fragmill.plans import jobs
from fragmill.plans.facts import DEFAULT_SETTINGS, LoadSettings
from fragmill.plans.ingest import ingest_folder
from fragmill.plans.load import LoadSummary
from fragmill.plans.upkeep import compact_warehouse, retract_matches
from fragmill.runtime import get_spark_session
from fragmill.sinks.table import TARGET_FILE_BYTES, StoredTable
from fragmill.sinks.warehouse import Warehouse
from fragmill.sources.decoding import decode_recordings
from fragmill.sources.manifest import (
    find_recordings,
    list_files,
    with_content,
    with_folder_recording_count,
)
from fragmill.sources.recordings import decode_to_folder
from fragmill.sources.schemas import SchemaError
from fragmill.sources.telemetry import read_tables, table_path
from fragmill.streaming import combat, kills
from fragmill.streaming.feeds import Feed
from fragmill.streaming.warehouse import stream_warehouse_load


class ModelSpec(NamedTuple):
    """The raw tables that a model's examples are made from, and its three steps."""

    tables: Sequence[str]
    examples: Callable[..., DataFrame]
    train: Callable[[DataFrame, str], None]
    score: Callable[[DataFrame, str], DataFrame]


MODELS = {
    "round_win": ModelSpec(
        ("rounds", "ticks", "headers"),
        wins.round_win_examples,
        wins.train_round_win,
        wins.score_round_win,
    ),
    "live_win": ModelSpec(
        ("rounds", "kills"),
        wins.live_win_examples,
        wins.train_live_win,
        wins.score_live_win,
    ),
    "shot_hit": ModelSpec(
        ("event_log", "player_state", "damages"),
        shot_hits.shot_examples,
        shot_hits.train_shot_hit,
        shot_hits.score_shot_hit,
    ),
    "places": ModelSpec(
        ("ticks", "headers"),
        places.place_examples,
        places.train_places,
        places.score_places,
    ),
    "styles": ModelSpec(
        ("ticks", "kills", "smokes"),
        styles.player_rates,
        styles.train_styles,
        styles.score_styles,
    ),
}

STREAMS = {
    "warehouse_load": stream_warehouse_load,
    "game_state": kills.stream_game_state,
    "entry_kills": kills.stream_entry_kills,
    "player_totals": kills.stream_player_totals,
    "shot_damage": combat.stream_shot_damage,
    "smoke_pops": combat.stream_smoke_pops,
    "firefights": combat.stream_firefights,
}

PATH_ARG_HELP = {
    "input": "the telemetry folder",
    "warehouse": "the warehouse folder",
    "recordings": "a tournament folder, or for find and decode a folder of them",
    "model": "the folder in which the model is stored",
    "output": "the folder to write to",
    "table": "the folder of one stored table",
}


def find(spark: SparkSession, args: Namespace) -> None:
    """List the recordings in the tournament folders, without opening them."""
    _write_or_show(
        with_folder_recording_count(
            find_recordings(list_files(spark, args.recordings))
        ),
        args.output,
    )


def decode(spark: SparkSession, args: Namespace) -> None:
    """Decode recordings into a new telemetry folder, and say how many failed."""
    manifest = list_files(spark, args.recordings)
    if args.decoder:
        report = decode_recordings(
            manifest, args.decoder, args.output, dict(args.extra)
        )
    else:
        report = decode_to_folder(with_content(manifest), args.output)
    n_failed = report.where("NOT decoded").count()
    stored = table_path(args.output, "decoding")
    print(
        f"{n_failed} of {report.count()} recordings failed; {stored} has every reason."
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Decode the recordings of one tournament folder and load them, skipping bad files."""
    _print_load_summary(
        ingest_folder(
            spark, args.recordings, args.warehouse, _build_load_settings(args)
        )
    )


def validate(spark: SparkSession, args: Namespace) -> None:
    """Store the recordings that cannot be loaded, and count them by reason."""
    jobs.quarantine_recordings(spark, args.input, args.output).groupBy(
        "reason"
    ).count().show(truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load the recordings that the warehouse lacks. Run it again to resume a stopped load."""
    settings = _build_load_settings(args)
    if args.tournament is None:
        _print_load_summary(
            jobs.build_warehouse(spark, args.input, args.warehouse, settings)
        )
    else:
        _print_load_summary(
            jobs.load_tournament(
                spark, args.input, args.tournament, args.warehouse, settings
            )
        )


def reload(spark: SparkSession, args: Namespace) -> None:
    """Replace the stored rows of recordings that were decoded again."""
    _print_load_summary(
        jobs.reload_matches(
            spark, args.input, args.warehouse, _build_load_settings(args)
        )
    )


def trial(spark: SparkSession, args: Namespace) -> None:
    """Load the first few recordings into a separate warehouse, in place of any earlier trial."""
    _print_load_summary(
        jobs.trial_load(
            spark, args.input, args.warehouse, args.n, _build_load_settings(args)
        )
    )


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a telemetry folder."""
    _write_or_show(named_queries()[args.name](spark, args.input), args.output)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the warehouse's tables."""
    Warehouse(spark, args.warehouse).register_views()
    _write_or_show(spark.sql(args.statement), args.output)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Bring a streamed table up to date, carrying on from where it last stopped."""
    feed = Feed(spark, args.input, args.files_per_batch, args.interval)
    STREAMS[args.name](feed, args.output).query.awaitTermination()


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model and store it."""
    model = MODELS[args.name]
    model.train(
        model.examples(*read_tables(spark, args.input, *model.tables)), args.model
    )


def score(spark: SparkSession, args: Namespace) -> None:
    """Apply a stored model to a telemetry folder."""
    model = MODELS[args.name]
    examples = model.examples(*read_tables(spark, args.input, *model.tables))
    _write_or_show(model.score(examples, args.model), args.output)


def retract(spark: SparkSession, args: Namespace) -> None:
    """Delete matches from the warehouse, and keep later loads from bringing them back."""
    named = spark.createDataFrame([(key,) for key in args.keys], "match_key string")
    retract_matches(spark, args.warehouse, named)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the files of a warehouse or one table, and list the folders that may be deleted."""
    if args.warehouse:
        released = compact_warehouse(spark, args.warehouse, args.target_mib << 20)
    else:
        table = StoredTable(spark, args.table)
        table.compact(args.target_mib << 20)
        released = table.unused_folders()
    for folder in released:
        print(folder)


def _build_load_settings(args: Namespace) -> LoadSettings:
    dropped = {table: columns for table, *columns in args.drop}
    return LoadSettings(args.half_length, args.team_size, args.smoke_radius, dropped)


def _print_load_summary(summary: LoadSummary) -> None:
    print(f"Loaded {summary.n_loaded} recordings and rejected {summary.n_rejected}.")


def _write_or_show(result: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        result.write.parquet(output_dir)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The parser of all subcommands. Each but `list` leaves its function in `run`."""
    parser = ArgumentParser(
        prog="fragmill", description="Match telemetry jobs on Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[SparkSession, Namespace], None], *folders: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for folder in folders:
            options.add_argument(
                f"--{folder}", required=True, metavar="DIR", help=PATH_ARG_HELP[folder]
            )
        return options

    def loading(
        run: Callable[[SparkSession, Namespace], None], source: str = "input"
    ) -> ArgumentParser:
        options = command(run, source, "warehouse")
        options.add_argument(
            "--half-length", type=int, default=DEFAULT_SETTINGS.half_length
        )
        options.add_argument(
            "--team-size", type=int, default=DEFAULT_SETTINGS.team_size
        )
        options.add_argument(
            "--smoke-radius", type=float, default=DEFAULT_SETTINGS.smoke_radius
        )
        options.add_argument(
            "--drop",
            action="append",
            nargs="+",
            default=[],
            metavar=("TABLE", "COLUMN"),
            help="the columns to leave out of an event table, in place of the usual ones",
        )
        return options

    def showing(options: ArgumentParser) -> ArgumentParser:
        options.add_argument(
            "--output", metavar="DIR", help="write all rows as Parquet here"
        )
        return options

    commands.add_parser("list", help="List the named queries.")
    showing(command(find, "recordings"))
    decoding = command(decode, "recordings", "output")
    decoding.add_argument(
        "--decoder",
        type=pkgutil.resolve_name,
        metavar="MODULE:FUNCTION",
        help="for other formats",
    )
    decoding.add_argument(
        "--extra",
        action="append",
        nargs=2,
        default=[],
        metavar=("TABLE", "COLUMNS"),
        help='further columns that the decoder yields, such as: kills "penetrated bigint"',
    )
    loading(ingest, "recordings")
    command(validate, "input", "output")
    loading(load).add_argument("--tournament", help="load only this tournament folder")
    loading(reload)
    loading(trial).add_argument(
        "-n", type=int, default=jobs.TRIAL_SIZE, help="how many to try"
    )
    showing(command(query, "input")).add_argument(
        "name", choices=named_queries(), metavar="NAME"
    )
    showing(command(sql, "warehouse")).add_argument("statement")
    command(train, "input", "model").add_argument("name", choices=MODELS)
    showing(command(score, "input", "model")).add_argument("name", choices=MODELS)
    command(retract, "warehouse").add_argument("keys", nargs="+", metavar="MATCH_KEY")

    compacting = command(compact)
    compacting.add_argument("--target-mib", type=int, default=TARGET_FILE_BYTES >> 20)
    place = compacting.add_mutually_exclusive_group(required=True)
    for folder in ("warehouse", "table"):
        place.add_argument(f"--{folder}", metavar="DIR", help=PATH_ARG_HELP[folder])

    streaming = command(stream, "input", "output")
    streaming.add_argument("name", choices=STREAMS)
    streaming.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )
    streaming.add_argument("--files-per-batch", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the subcommand named on the command line."""
    args = build_parser().parse_args(argv)
    if args.command == "list":
        for name, function in named_queries().items():
            print(f"{name:28}{inspect.getdoc(function)}")
        return
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        args.run(get_spark_session(f"fragmill {args.command}"), args)
    except (SchemaError, FileExistsError, FileNotFoundError) as refusal:
        raise SystemExit(f"fragmill {args.command}: {refusal}") from refusal
