"""NumPy and Arrow idioms for work on many rows at once inside a task."""

from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import ledgerlake

# The functions that tasks call travel with the tasks, so executors needn't have this package.
cloudpickle.register_pickle_by_value(ledgerlake)

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

SLICE_LENGTH = 2**20


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, with the SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the given ranges, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The start and the length of each stretch in which none of the columns changes."""
    changes = np.ones(len(columns[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    edges = np.flatnonzero(changes)
    return edges[:-1], np.diff(edges)


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the half-open ranges."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


def to_list_array(
    lengths: Sequence[int], values: np.ndarray | pa.Array, nulls: pa.Array | None = None
) -> pa.Array:
    """Cut values into an Arrow array of lists with the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values, mask=nulls
    )


def sliced_udf(
    function: Callable[[pa.Array], pa.Array], returns: str
) -> Callable[[Column], Column]:
    """An Arrow UDF over texts or lists that gives ``function`` one of its :func:`bounded_slices` at a time."""
    result_type = to_arrow_type(DataType.fromDDL(returns))

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                function(piece).cast(result_type)
                for piece in bounded_slices(values, values)
            ]
        )

    return arrow_udf(apply, returns)


def apply_per_row(function: Callable, returns: str, *columns: Column) -> Column:
    """Call a plain function with each row's values, which travel in Arrow batches."""

    def apply(*arrays: pa.Array) -> pa.Array:
        return pa.array(map(function, *(array.to_pylist() for array in arrays)))

    return arrow_udf(apply, returns)(*columns)


def bounded_slices(rows: Rows, sized_by: pa.Array) -> Iterator[Rows]:
    """Cut rows so that their texts or lists have about ``SLICE_LENGTH`` bytes or elements in each slice."""
    measure = (
        pc.list_value_length if pa.types.is_list(sized_by.type) else pc.binary_length
    )
    before = lengths_to_offsets(measure(sized_by).fill_null(0).to_numpy())[:-1]
    for start, length in zip(*runs(before // SLICE_LENGTH)):
        yield rows.slice(start, length)
