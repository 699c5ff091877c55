"""Running NumPy and Arrow code over the texts of a task, a bounded block at a time."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fragmill.llm.arrays import lengths_to_offsets, find_run_starts
from fragmill.llm.corpus import sanitized_text

# Small enough for a block's working arrays to stay in the processor's cache.
BLOCK_BYTES = 1 << 19


def ship_package() -> None:
    """Send this package's task code with the job, so executors need not have it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def apply_text_udf(
    compute: Callable[..., Sequence],
    schema: str,
    *others: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """The struct column whose fields `compute(texts, *others)` returns, one array for each.

    It is given about `block_bytes` of whole texts at a time, none of them null. A task's memory
    thus depends on its longest text and not on the size of its partition.
    """
    record = StructType.fromDDL(schema)
    arrow_record = to_arrow_type(record)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            offsets = lengths_to_offsets(pc.binary_length(columns[0]).to_numpy())
            cuts = [*find_run_starts(offsets[:-1] // block_bytes), len(columns[0])]
            for first, end in pairwise(cuts):
                fields = compute(*(column[first:end] for column in columns))
                yield pa.StructArray.from_arrays(fields, arrow_record.names).cast(
                    arrow_record
                )

    ship_package()
    return arrow_udf(run, record)(struct(sanitized_text(), *others))


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """One list of `values` between each two neighbouring `bounds`."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def build_struct_lists(bounds: np.ndarray, **fields: np.ndarray) -> pa.ListArray:
    """Like `lists`, of structs with these fields."""
    return lists(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
