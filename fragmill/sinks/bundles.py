"""Write table bundles: mappings of name to DataFrame, each stored in the table `<root>/<name>`.

Tables are written concurrently. All DataFrames are validated against any existing tables before
the first write, so a bundle rejected for schema drift writes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fragmill.runtime import run_concurrently, memoize
from fragmill.sinks.table import StoredTable

TableBundle = Mapping[str, DataFrame]


class LazyTableBundle(Mapping[str, DataFrame]):
    """A bundle that builds each DataFrame on first access, since building may trigger Spark jobs."""

    def __init__(self, builders: Mapping[str, Callable[[], DataFrame]]):
        self._frames = {name: memoize(builder) for name, builder in builders.items()}

    def __getitem__(self, name: str) -> DataFrame:
        return self._frames[name]()

    def __iter__(self) -> Iterator[str]:
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)


def append_tables(
    spark: SparkSession, bundle: TableBundle, root: str, assume_new: bool = False
) -> None:
    """Create any missing tables and append the matches that each table does not already contain.

    Set `assume_new` if all matches are known to be new, to skip scanning each table's existing keys.
    """
    validate_table_schemas(spark, bundle, root)
    _for_each_table(
        spark,
        bundle,
        root,
        StoredTable.append if assume_new else StoredTable.append_new,
    )


def upsert_tables(
    spark: SparkSession, bundle: TableBundle, root: str, matches: DataFrame
) -> None:
    """Replace each table's rows for `matches` with the bundle's rows, keeping other matches."""
    validate_table_schemas(spark, bundle, root)
    _for_each_table(
        spark, bundle, root, partial(StoredTable.upsert, also_remove=matches)
    )


def replace_tables(spark: SparkSession, bundle: TableBundle, root: str) -> None:
    """Overwrite each table with the bundle's rows, regardless of its existing data and schema."""
    _for_each_table(spark, bundle, root, StoredTable.replace)


def validate_table_schemas(spark: SparkSession, bundle: TableBundle, root: str) -> None:
    """Raise `SchemaDriftError` if any DataFrame does not match its target table's schema."""
    _for_each_table(spark, bundle, root, StoredTable.aligned)


def _for_each_table(
    spark: SparkSession,
    bundle: TableBundle,
    root: str,
    action: Callable[[StoredTable, DataFrame], object],
) -> None:
    tables = {name: StoredTable(spark, f"{root}/{name}") for name in bundle}
    run_concurrently(spark, lambda name: action(tables[name], bundle[name]), bundle)
