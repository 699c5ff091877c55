"""Row content hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import isnull, lit, xxhash64


def content_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """Return a 64-bit hash of `columns`, including null flags because `xxhash64` skips nulls."""
    return xxhash64(lit(seed), *columns, *map(isnull, columns))
