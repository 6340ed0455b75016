"""Helpers for running NumPy code on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from transferlens.functions.names import unique_column_name
from transferlens.runtime.shipping import ship_package

# Small enough that the arrays derived from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


def with_computed_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    schema: str,
    compute_fn: Callable[..., Sequence],
    slice_size: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``compute_fn`` takes one array per input column and returns one per output column. The first input column
    must hold strings or lists, and is sliced to about ``slice_size`` bytes or elements per call. Only
    ``input_cols`` are sent from the JVM to Python.
    """
    ship_package(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def compute_batch(*columns: pa.Array) -> pa.Array:
        chunks = [
            _to_struct_array(
                compute_fn(*(column[start:end] for column in columns)), fields
            )
            for start, end in _run_bounds(_start_offsets(columns[0]) // slice_size)
        ]
        # Python workers are reused across tasks, so Arrow would otherwise hold on to its peak allocation.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(chunks) if chunks else pa.array([], pa.struct(fields))

    result_col = unique_column_name("_computed", df)
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it in every filter on its result.
    result_df = df.withColumn(
        result_col,
        arrow_udf(compute_batch, output_schema).asNondeterministic()(*input_cols),
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_schema.names}
    ).drop(result_col)


def map_batches(
    df: DataFrame,
    schema: str,
    process_fn: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
) -> DataFrame:
    """Apply ``process_fn`` with ``mapInArrow``. Each item it yields must hold one array per column of ``schema``."""
    ship_package(df.sparkSession)
    fields = list(to_arrow_schema(StructType.fromDDL(schema)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in process_fn(batches):
            yield pa.RecordBatch.from_struct_array(_to_struct_array(columns, fields))
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def iter_array_slices(
    values: pa.Array, slice_size: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Yield slices of a string or list array of about ``slice_size`` bytes or elements. Values are never split."""
    for start, end in _run_bounds(_start_offsets(values) // slice_size):
        yield values[start:end]


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, slice_size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batches`` with about ``slice_size`` bytes or elements in ``column``."""
    for batch in batches:
        for start, end in _run_bounds(_start_offsets(batch[column]) // slice_size):
            yield batch[start:end]


def iter_group_slices(
    batches: Iterable[pa.RecordBatch], key: str, column: str, slice_size: int
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_batch_slices``, but keep rows with the same ``key`` together. Input must be sorted by ``key``.

    Small groups are packed into one slice to amortize the per-call overhead.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch]) if pending else batch
        group_start = np.maximum.accumulate(
            np.arange(len(combined)) * run_start_mask(combined[key].to_numpy())
        )
        slices = [
            combined[start:end]
            for start, end in _run_bounds(
                _start_offsets(combined[column])[group_start] // slice_size
            )
        ]
        yield from slices[:-1]
        pending = slices[-1:]
    yield from pending


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run ``lengths`` to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the run index of each element, given the ``lengths`` of consecutive runs."""
    return np.repeat(np.arange(len(lengths)), lengths)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of a list array. Nulls are treated as empty lists."""
    return lengths_to_offsets(_value_sizes(lists)), lists.flatten().to_numpy(
        zero_copy_only=False
    )


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from ``offsets`` into ``data``, without copying ``data``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and bytes of a string or binary array. Nulls are treated as empty values."""
    values = values.cast(pa.binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _value_sizes(values: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def _start_offsets(values: pa.Array) -> np.ndarray:
    return lengths_to_offsets(_value_sizes(values))[:-1]


def _run_bounds(values: np.ndarray) -> Iterator[tuple[int, int]]:
    starts = np.flatnonzero(run_start_mask(values)).tolist()
    return zip(starts, [*starts[1:], len(values)])


def _to_struct_array(columns: Sequence, fields: list[pa.Field]) -> pa.StructArray:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, fields, strict=True)
    ]
    return pa.StructArray.from_arrays(arrays, fields=fields)
