"""Run vectorised code in Spark tasks on slices sized independently of the Arrow batch size."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from flatmart.llm.support.arrays import Ragged, lengths_to_offsets, slice_by_size

SLICE_SIZE = 1 << 19

# Fixed per-row overhead, which bounds the row count of a slice even when rows are tiny.
_ROW_SIZE = 1 << 10


def iter_row_slices(array: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Yield slices of about `slice_size` text bytes or list elements, without splitting rows."""
    return slice_by_size(_sizes(array) + _ROW_SIZE, slice_size)


def map_slices(
    col: Column,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply `func` to `col` as an Arrow UDF, one slice of rows at a time."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_row_slices(batch, slice_size):
                yield func(batch[row_slice])

    return arrow_udf(apply_to_slices, return_type)(col)


def _sizes(array: pa.Array) -> np.ndarray:
    if pa.types.is_struct(array.type):
        return sum(map(_sizes, array.flatten()))
    if not pa.types.is_nested(array.type):
        return pc.binary_length(array).fill_null(0).to_numpy().astype(np.int64)
    lengths = pc.list_value_length(array).fill_null(0).to_numpy().astype(np.int64)
    if array.type.value_type not in (pa.string(), pa.large_string()):
        return lengths
    return Ragged(_sizes(array.flatten()), lengths_to_offsets(lengths)).reduce(np.add)
