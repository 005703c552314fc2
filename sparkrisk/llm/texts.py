"""Helpers for processing Spark text columns in NumPy: batching, word splitting, hashing and sparse matrices."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, xxhash64

from sparkrisk.functions.numeric import quoted
from sparkrisk.llm.tasks import prefetch_batches, releasing_memory

# Word delimiters: space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE_BYTES = b" \t\n\v\f\r"

ROW_KEY = ["id", "tag"]

_IS_WORD_BYTE = bytes(byte not in WHITESPACE_BYTES for byte in range(256))
_BATCH_BYTES = 1 << 20


def named(column: str) -> Column:
    """Reference a column by name, quoting it so that special characters are taken literally."""
    return col(quoted(column))


def to_utf8_bytes(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(named(column).cast("string"), lit("")).cast("binary")


def build_row_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``ROW_KEY`` columns, which distinguish different texts even if their ids are null or duplicated."""
    text = to_utf8_bytes(text_column)
    return [
        coalesce(named(id_column).try_cast("long"), xxhash64(text)).alias("id"),
        F.hash(text).alias("tag"),
    ]


def map_texts(
    func: Callable[[list[bytes]], pa.Array],
    texts: Column,
    result_type: str,
    batch_bytes: int = _BATCH_BYTES,
) -> Column:
    """Apply ``func`` to whole texts in batches of about ``batch_bytes``. It must return one value per text."""

    @releasing_memory
    def apply_in_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in prefetch_batches(arrays):
            for batch_slice in batch_by_size(
                pc.binary_length(array).to_numpy(), batch_bytes
            ):
                yield func(array[batch_slice].to_pylist())

    return arrow_udf(apply_in_batches, result_type)(texts)


def batch_by_size(sizes: np.ndarray, batch_size: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total size, excluding the last item, is at most ``batch_size``."""
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // batch_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(rows: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    """Convert a sequence of NumPy arrays to an Arrow list array."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]).astype(np.int32), values
    )


def to_binary_array(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy Arrow binary array from the slices of ``data`` between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def concatenate_lists(lists: pa.ListArray, offsets: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[offsets], lists.values)


def find_word_bounds(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the start (inclusive) and end (exclusive) byte offsets of each word."""
    in_word = np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with one row per text."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: Iterable[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        """Build a matrix from one or more rows, each given as (column indices, values)."""
        columns, values = zip(*rows)
        return cls(
            lengths_to_offsets([len(row) for row in columns]),
            np.concatenate(columns),
            np.concatenate(values),
        )

    @property
    def is_filled(self) -> np.ndarray:
        """Boolean mask of the non-empty rows."""
        return np.diff(self.offsets) > 0

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a dense vector."""
        products = np.zeros(len(self.offsets) - 1)
        is_nonempty = self.is_filled
        terms = np.multiply(vector[self.columns], self.values, dtype=np.float64)
        products[is_nonempty] = np.add.reduceat(terms, self.offsets[:-1][is_nonempty])
        return products
