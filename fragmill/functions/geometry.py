"""Geometry expressions for map positions. A point is a sequence of coordinate columns."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, sqrt, when

Point = Sequence[Column]


def point(prefix: str = "", axes: str = "xyz") -> list[Column]:
    """Return the point stored in the columns `<prefix>x`, `<prefix>y` and `<prefix>z`."""
    return [col(prefix + axis) for axis in axes]


def is_finite(*values: Column) -> Column:
    """True if no value is null, NaN or infinite. Spark orders NaN above infinity."""
    return reduce(operator.and_, (F.abs(value) < float("inf") for value in values))


def squared_distance(a: Point, b: Point) -> Column:
    """Return the squared Euclidean distance between two points of any dimension."""
    offset = _difference(a, b)
    return _dot(offset, offset)


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points of any dimension."""
    return sqrt(squared_distance(a, b))


def is_within(a: Point, b: Point, radius: float) -> Column:
    """True if the points are less than `radius` apart; never true for null or non-finite points."""
    return squared_distance(a, b) < radius * radius


def is_near_segment(centre: Point, start: Point, end: Point, radius: float) -> Column:
    """True if `centre` is less than `radius` from the segment between `start` and `end`.

    The comparison is cross-multiplied to avoid rounding errors from division at the boundary.
    """
    direction = _difference(end, start)
    offset = _difference(centre, start)
    projection = _dot(offset, direction)
    squared_length = _dot(direction, direction)
    scaled_squared_distance = (
        _dot(offset, offset) * squared_length - projection * projection
    )
    return (
        when(projection <= 0, is_within(centre, start, radius))
        .when(projection >= squared_length, is_within(centre, end, radius))
        .otherwise(scaled_squared_distance < squared_length * (radius * radius))
    )


def grid_cell(size: float, prefix: str = "") -> list[Column]:
    """Return a point's `cell_x` and `cell_y` on a square grid, flooring so -0.5 is in cell -1."""
    return [floor(col(prefix + axis) / size).alias(f"cell_{axis}") for axis in "xy"]


def _difference(a: Point, b: Point) -> list[Column]:
    return [p - q for p, q in zip(a, b, strict=True)]


def _dot(a: Point, b: Point) -> Column:
    return reduce(operator.add, (p * q for p, q in zip(a, b, strict=True)))
