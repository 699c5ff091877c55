"""Explode one row into several."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, inline, struct


def explode_variants(names: Sequence[str], *variants: Sequence[Column | str]) -> Column:
    """Return a `select` expression that emits one row per variant, with the columns `names`.

    For example, this can emit an attacker row and a victim row for each kill in a single scan,
    whereas a union would read its input once per variant.
    """

    def to_struct(values: Sequence[Column | str]) -> Column:
        columns = (col(value) if isinstance(value, str) else value for value in values)
        return struct(
            *(column.alias(name) for column, name in zip(columns, names, strict=True))
        )

    return inline(array(*map(to_struct, variants)))
