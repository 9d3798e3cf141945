"""Helpers for Arrow UDFs that process text in slices of bounded size."""

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Memory use scales with the amount of text, but Spark sizes its batches mainly by row count.
_SLICE_LENGTH = 1 << 20


def slice_bounds(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Yield (offset, length) for slices of about 1M bytes or elements, never splitting a value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    lengths = length_func(values).fill_null(0).to_numpy()
    slice_ids = np.cumsum(lengths, dtype=np.int64) // _SLICE_LENGTH
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(values)]):
        yield start, end - start


def batched_udf(
    func: Callable[..., pa.Array | list], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to bounded slices of each batch.

    ``func`` must return one result per row. Slices are sized by the first argument, which should
    be the largest column.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arguments = batch if isinstance(batch, tuple) else (batch,)
            for offset, length in slice_bounds(arguments[0]):
                results = func(*[values.slice(offset, length) for values in arguments])
                yield pa.array(results, arrow_type)

    return arrow_udf(apply_in_slices, spark_type)


class _PickleWithCode:
    """Unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object of bounded size, so each worker loads it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_PickleWithCode(model))


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` for hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
