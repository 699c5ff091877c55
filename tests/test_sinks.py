"""Tests for StoredTable and multi-table (bundle) writes."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from fragmill.sinks.bundles import append_tables, upsert_tables
from fragmill.sinks.table import SchemaDriftError, StoredTable
from tests.support.rows import values


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "scores"))


@pytest.fixture
def batch(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "match_key string, n int"
    ).coalesce(1)


def content(table):
    return values(table.read(), "match_key", "n")


def test_append_new_resolves_columns_by_name_and_skips_existing_matches(table, batch):
    assert not table.exists()
    table.append_new(batch(("a", 1), ("a", 1)))
    table.append_new(batch(("a", 2), ("b", None)).select("n", "match_key"))
    assert table.read().columns == ["match_key", "n"]
    assert content(table) == [("a", 1), ("a", 1), ("b", None)]


def test_append_only_table_is_readable_as_plain_parquet(spark, table, batch):
    table.append(batch(("a", 1)))
    table.append(batch(("b", 2)))
    assert values(spark.read.parquet(table.path), "match_key", "n") == content(table)


def test_schema_drift_in_one_table_rejects_entire_bundle(spark, tmp_path, batch):
    append_tables(
        spark, {"one": batch(("a", 1)), "two": batch(("a", 1))}, str(tmp_path)
    )
    drifted_df = batch(("b", 2)).withColumns({"n": lit("2"), "extra": lit(0)})
    paths_before = sorted(tmp_path.rglob("*"))
    with pytest.raises(
        SchemaDriftError, match=r"lacks \['n:int'\].*\['extra:int', 'n:string'\]"
    ):
        append_tables(spark, {"one": batch(("b", 2)), "two": drifted_df}, str(tmp_path))
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_upsert_replaces_whole_matches_and_is_idempotent(table, batch):
    table.append(batch(("a", 1), ("a", 2), ("b", 3)))
    snapshot_df = table.read()
    for _ in range(2):
        table.upsert(batch(("a", 4), ("c", 5), ("c", 5)))
    table.append(batch(("a", 6)))
    assert content(table) == [("a", 4), ("a", 6), ("b", 3), ("c", 5), ("c", 5)]
    assert values(snapshot_df, "n") == [1, 2, 3]


def test_read_filters_by_match_key(table, batch):
    table.append(batch(("a", 1), ("b", 2), ("c", 3), ("d", 4)))
    table.upsert(batch(("a", 5), ("b", 6)))
    filtered_df = table.read(matches=batch(("a", 0), ("a", 0), ("c", 0)))
    assert values(filtered_df, "match_key", "n") == [("a", 5), ("c", 3)]
    assert table.read(matches=batch()).isEmpty()


def test_upsert_supports_composite_and_null_keys(table, batch):
    table.append(batch(("a", None), ("a", None), ("a", 1), ("a", 1)))
    table.upsert(batch(("a", None)), key=["match_key", "n"])
    assert content(table) == [("a", None), ("a", 1), ("a", 1)]


def test_upsert_deletes_existing_rows_of_batch_match_with_no_new_rows(
    spark, tmp_path, table, batch
):
    table.append(batch(("a", 1), ("b", 2), ("c", 3)))
    upsert_tables(
        spark, {"scores": batch(("a", 4))}, str(tmp_path), batch(("a", 0), ("b", 0))
    )
    assert table.read().columns == ["match_key", "n"]
    assert content(table) == [("a", 4), ("c", 3)]


def test_uncommitted_write_is_ignored_and_can_be_retried(table, batch):
    table.append(batch(("a", 1)))
    uncommitted_path = f"{table.path}/stored_part=000000002-upsert.match_key"
    writer = batch(("a", 2)).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(uncommitted_path)
    assert content(table) == [("a", 1)]

    table.upsert(batch(("a", 2), ("a", 3)))
    assert content(table) == [("a", 2), ("a", 3)]
    assert table.unused_folders() == [uncommitted_path]


def test_compaction_preserves_rows_and_does_not_delete_old_parts(table, batch):
    table.append(batch(("a", 1), ("b", 2)))
    table.upsert(batch(("a", 3)))
    table.compact()
    assert content(table) == [("a", 3), ("b", 2)]
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True, True]
    assert all("-replace/" in file for file in table.read().inputFiles())


def test_compaction_targets_file_size_and_splits_large_match(spark, table):
    columns = ("if(id % 9 = 0, 'a', 'b') AS match_key", "xxhash64(id) AS seq")
    for _ in range(3):
        table.append(spark.range(6000, numPartitions=4).selectExpr(*columns))
    rows_before = values(table.read(), "match_key", "seq")
    total_bytes = sum(table.file_sizes())
    table.compact(target_bytes=total_bytes // 4 + 1)
    assert len(table.file_sizes()) == 4
    assert max(table.file_sizes()) < 2 * min(table.file_sizes())
    assert values(table.read(), "match_key", "seq") == rows_before


@pytest.mark.parametrize("write", ["append", "upsert"])
def test_merge_recent_parts_limits_active_parts_without_rewriting_old_ones(
    table, batch, write
):
    expected = []
    for n in range(13):
        key, removed_key = "abcde"[n % 5], "abcde"[(n + 2) % 5]
        if write == "upsert":
            table.upsert(batch((key, n)), also_remove=batch((removed_key, 0)))
            expected = [row for row in expected if row[0] not in (key, removed_key)]
        else:
            table.append(batch((key, n)))
        expected.append((key, n))
        table.merge_recent_parts(max_parts=3)
        assert content(table) == sorted(expected)
        assert len({Path(file).parent for file in table.read().inputFiles()}) <= 3
    folders = [folder.name for folder in Path(table.path).iterdir()]
    assert sum("replace" in name for name in folders) <= 2
    assert any("-from" in name for name in folders)
