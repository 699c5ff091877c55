"""Quoting for column names that come from the data."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Backtick-quote `names`. Decoders may emit dotted names, which Spark reads as struct fields."""
    return [f"`{name.replace('`', '``')}`" for name in names]
