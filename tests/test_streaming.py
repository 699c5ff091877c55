"""Tests that streaming results match batch results regardless of arrival order or restarts."""

from __future__ import annotations

import shutil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fragmill.sinks.table import StoredTable
from fragmill.sources.schemas import SCHEMAS, SchemaError
from fragmill.streaming.combat import (
    stream_firefights,
    stream_shot_damage,
    stream_smoke_pops,
)
from fragmill.streaming.feeds import STATE_STORE_SETTINGS, Feed
from fragmill.streaming.kills import (
    stream_entry_kills,
    stream_game_state,
    stream_player_totals,
)
from fragmill.streaming.warehouse import stream_warehouse_load
from tests.support.rows import make_arrow_table, kill, values
from tests.support.sql import assert_same_rows, run_reference_sql

SOURCE_TABLES_BY_STREAM = {
    stream_game_state: ["kills"],
    stream_entry_kills: ["kills"],
    stream_player_totals: ["kills"],
    stream_shot_damage: ["event_log", "damages"],
    stream_smoke_pops: ["event_log", "smokes"],
    stream_firefights: ["damages"],
    stream_warehouse_load: ["manifest"],
}


def append_feed_file(folder: Path, table: str, rows: pa.Table) -> None:
    """Atomically add a file to a stream source by writing to a hidden name and renaming it."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, table_dir / "_incoming")
    (table_dir / "_incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def fail_after_first_upsert(patch: pytest.MonkeyPatch) -> None:
    """Fail a micro-batch after its first upsert, forcing the next run to replay it."""
    original_upsert = StoredTable.upsert

    def upsert_and_fail(*args, **kwargs):
        original_upsert(*args, **kwargs)
        raise OSError("made-up failure")

    patch.setattr(StoredTable, "upsert", upsert_and_fail)


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_STREAM, ids=lambda job: job.__name__)
def test_stream_matches_batch_despite_late_data_and_restarts(
    spark, damaged_dir, tmp_path, job
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    late_rows = {}
    for seed, table in enumerate(SCHEMAS):
        if table in SOURCE_TABLES_BY_STREAM[job]:
            rows = pq.read_table(f"{damaged_dir}/{table}.parquet")
            is_late = np.random.default_rng(seed).random(len(rows)) < 0.5
            append_feed_file(input_dir, table, rows.filter(~is_late))
            late_rows[table] = rows.filter(is_late)
        else:
            shutil.copy(f"{damaged_dir}/{table}.parquet", input_dir)
    source = Feed(spark, str(input_dir))

    job(source, output_dir).query.awaitTermination()
    for table, rows in late_rows.items():
        append_feed_file(input_dir, table, rows)
    if job is not stream_smoke_pops:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            fail_after_first_upsert(patch)
            job(source, output_dir).result()

    assert_same_rows(
        job(source, output_dir).result(), run_reference_sql(job.__name__, damaged_dir)
    )


def test_late_hit_merges_two_firefights_in_running_stream(spark, tmp_path):
    def append_hits(*ticks):
        rows = make_arrow_table(
            "damages", [kill("t1", "ct1", tick=tick) for tick in ticks]
        )
        append_feed_file(tmp_path, "damages", rows)

    append_hits(-10, 0, 320, 1000)
    stream = stream_firefights(
        Feed(spark, str(tmp_path), interval="0 seconds"), f"{tmp_path}/out"
    )
    try:
        stream.query.processAllAvailable()
        assert values(stream.read(), "first_tick", "n_hits") == [
            (-10, 2),
            (320, 1),
            (1000, 1),
        ]
        append_hits(319)
        stream.query.processAllAvailable()
        assert values(stream.read(), "first_tick", "n_hits") == [(-10, 4), (1000, 1)]
    finally:
        stream.query.stop()


def test_deduplicates_kills_across_batches(spark, tmp_path):
    for seq in range(2):
        append_feed_file(
            tmp_path, "kills", make_arrow_table("kills", [kill("t1", "ct1", seq=seq)])
        )
    stream = stream_player_totals(
        Feed(spark, str(tmp_path), files_per_batch=1), f"{tmp_path}/out"
    )
    assert values(stream.result(), "name", "n_kills", "n_deaths") == [
        ("ct1", 0, 1),
        ("t1", 1, 0),
    ]
    assert stream.query.lastProgress.batchId == 1


@pytest.mark.parametrize(
    "job", [stream_game_state, stream_smoke_pops, stream_warehouse_load]
)
def test_stream_starts_with_empty_source(spark, tmp_path, job):
    assert job(Feed(spark, str(tmp_path)), f"{tmp_path}/out").result().collect() == []
    assert all(
        spark.conf.get(setting, None) is None for setting in STATE_STORE_SETTINGS
    )


def test_stream_fails_to_start_on_missing_column(spark, tmp_path):
    append_feed_file(
        tmp_path, "kills", make_arrow_table("kills", [{}]).drop(["victim_side"])
    )
    with pytest.raises(SchemaError, match="victim_side"):
        Feed(spark, str(tmp_path)).stream("kills")


def test_late_file_with_missing_column_fails_its_batch(spark, tmp_path):
    kills = make_arrow_table("kills", [kill("t1", "ct1")])
    append_feed_file(tmp_path, "kills", kills)
    stream = stream_game_state(
        Feed(spark, str(tmp_path), interval="0 seconds"), f"{tmp_path}/out"
    )
    try:
        stream.query.processAllAvailable()
        append_feed_file(tmp_path, "kills", kills.drop(["victim_side"]))
        with pytest.raises(
            StreamingQueryException, match="2.parquet lacks .* victim_side"
        ):
            stream.query.processAllAvailable()
    finally:
        stream.query.stop()
    assert values(stream.read(), "ct_alive", "n_kills") == [(4, 1)]


@pytest.mark.parametrize(
    ("job", "table", "column", "wanted"),
    [
        (stream_firefights, "damages", "n_hits", 5),
        (stream_entry_kills, "kills", "tick", -4),
    ],
)
def test_output_stays_within_max_parts_across_batches(
    spark, tmp_path, job, table, column, wanted
):
    append_feed_file(tmp_path, "rounds", make_arrow_table("rounds", [{}]))
    for seq in range(5):
        append_feed_file(
            tmp_path,
            table,
            make_arrow_table(table, [kill("t1", "ct1", seq=seq, tick=-seq)]),
        )
    source = Feed(spark, str(tmp_path), files_per_batch=1, max_parts=2)
    result_df = job(source, f"{tmp_path}/out").result()
    assert values(result_df, column) == [wanted]
    assert len({Path(file).parent for file in result_df.inputFiles()}) <= 2
