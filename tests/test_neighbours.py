"""Tests comparing nearest-neighbour search with a brute-force all-pairs search."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from fragmill.operators.neighbours import find_nearest_neighbours
from tests.support.rows import values


def find_nearest_brute_force(points: pd.DataFrame, axes: list[str]) -> pd.DataFrame:
    neighbours = []
    for _, group in points.sort_values(["owner", "item"]).groupby("group"):
        positions = group[axes].to_numpy()
        owners = group.owner.to_numpy()
        for item, owner, position in zip(group.item, owners, positions, strict=True):
            distances = np.where(
                owners != owner, np.linalg.norm(positions - position, axis=1), np.inf
            )
            if np.isfinite(distances.min()):
                neighbours.append(
                    (item, group.item.iloc[distances.argmin()], distances.min())
                )
    return pd.DataFrame(sorted(neighbours), columns=["item", "other_item", "distance"])


@pytest.mark.parametrize(
    ("axes", "resolution"), [(list("wxyz"), 0.5), (list("xy"), 1e6)]
)
def test_search_is_exact_with_skewed_owners_duplicates_and_outliers(
    spark, axes, resolution
):
    positions = np.random.default_rng(0).normal(0, 400, (3000, len(axes)))
    positions[::3] = 7.0
    positions[1::30] *= 1e-7
    positions[-3:] *= 1e9
    points = pd.DataFrame(positions, columns=axes).assign(
        group=["one owner only" if n < 10 else "mixed" for n in range(3000)],
        owner=["hot" if n < 2000 else f"owner {n // 20}" for n in range(3000)],
        item=range(3000),
    )
    actual = find_nearest_neighbours(
        spark.createDataFrame(points), axes, resolution, rows_per_block=2000
    )
    expected = find_nearest_brute_force(points, axes)
    pd.testing.assert_frame_equal(
        actual.select(*expected).orderBy("item").toPandas(), expected
    )


def test_finds_neighbour_when_blocks_contain_only_same_owner(spark):
    rows = [("g", "big", n, float(n)) for n in range(200)] + [("g", "small", 0, 1000.0)]
    points = spark.createDataFrame(
        rows, "group string, owner string, item long, x double"
    )
    actual = find_nearest_neighbours(points, ["x"], 1.0, rows_per_block=50)
    assert values(actual, "distance") == [801.0, *map(float, range(801, 1001))]
