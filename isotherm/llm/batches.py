"""Helpers for applying Python functions to a text column in size-bounded Arrow batches."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

MAX_BATCH_BYTES = 1 << 20
CHUNK_CHARS = 1 << 16

# Words are delimited by ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BEFORE_SPACE_PATTERN = re.compile(r"(?=[\x20\x09-\x0D])")


def sanitize_text(text: Column | str) -> Column:
    """Replace null with an empty string, and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def with_batch_columns(
    docs: DataFrame,
    text_col: str,
    func: Callable[[pa.StringArray], tuple],
    schema_ddl: str,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Add the columns declared in ``schema_ddl`` by applying ``func`` to batches of text.

    ``func`` returns one array or list per column. There is no shuffle, and only the text column
    leaves the JVM. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batch(texts):
        arrays = [
            pa.array(column, field.type) for column, field in zip(func(texts), fields)
        ]
        return pa.StructArray.from_arrays(arrays, fields=fields)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(texts).to_numpy(), batch_bytes
            ):
                yield process_batch(texts[batch_slice])

    struct_col = schema.names[0]
    with_struct = docs.withColumn(
        struct_col, make_arrow_udf(process_batches, schema)(sanitize_text(text_col))
    )
    return with_struct.withColumns(
        {name: col(struct_col)[name] for name in schema.names}
    )


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: StructType | str
) -> Callable:
    """Create an Arrow UDF, marked nondeterministic so that it is evaluated once per row.

    The optimizer would otherwise inline the call into every filter on its result.
    """
    return arrow_udf(func, return_type).asNondeterministic()


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``; a larger item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        max_stop = np.searchsorted(offsets, offsets[start] + max_size, side="right") - 1
        stop = max(int(max_stop), start + 1)
        yield slice(start, stop)
        start = stop


def pieces(text: str, boundary: re.Pattern, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Split ``text`` into chunks at the first ``boundary`` after every ``size`` characters."""
    start = 0
    while len(text) - start > size and (match := boundary.search(text, start + size)):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([np.zeros(1, np.int64), np.cumsum(sizes, dtype=np.int64)])


def segment_arange(sizes: np.ndarray) -> np.ndarray:
    """Return the concatenation of ``arange(size)`` for each segment size."""
    return np.arange(sizes.sum()) - np.repeat(sizes_to_offsets(sizes)[:-1], sizes)


def sum_segments(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each segment of ``values`` along the first axis; an empty segment sums to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def put_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Overwrite rows of a contiguous matrix, using a void view so each row takes a single copy."""
    row_dtype = np.dtype((np.void, matrix.shape[1] * matrix.itemsize))
    matrix.view(row_dtype).put(row_indices, values.view(row_dtype))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and the value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from ``data`` and byte offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ravel(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def rows_to_binary(matrix: np.ndarray) -> pa.BinaryArray:
    """Convert each row of a matrix to one binary value."""
    return to_binary_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def flatten_list_array(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements and the offsets of a list array; null lists count as empty."""
    sizes = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), sizes_to_offsets(
        sizes
    )
