"""Arrow helpers shared by the operators that work on whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once inside a task.  Intermediate arrays take about
#: twenty times as much, so a task stays near 100 MB however many rows a batch
#: has; a single longer text is handled alone.
CHUNK_BYTES = 4_000_000


def text_chunks(batches: Iterator[pa.RecordBatch], column: str = "text",
                chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``chunk_bytes`` in each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = batch.column(column)
        lengths = np.diff(value_offsets(sizes))
        block = np.cumsum(lengths) // chunk_bytes
        cuts = np.flatnonzero(np.diff(block)) + 1
        for start, stop in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(start, stop - start)


def value_offsets(values: pa.Array) -> np.ndarray:
    """Offsets of a string or binary array into its data buffer."""
    kind = np.int64 if pa.types.is_large_string(values.type) or pa.types.is_large_binary(values.type) else np.int32
    return np.frombuffer(values.buffers()[1], kind)[values.offset:values.offset + len(values) + 1]


def slices(data: bytes, offsets: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between consecutive offsets, without copying."""
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def to_bytes(values: pa.Array) -> list[bytes]:
    """The values of a binary array without nulls."""
    data, ends = values.buffers()[2].to_pybytes(), value_offsets(values).tolist()
    return [data[a:b] for a, b in zip(ends, ends[1:])]


def ragged_take(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``flat[starts[i]:starts[i] + lengths[i]]`` for every i."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts - (ends - lengths), lengths)
    return flat[np.arange(total) + shift]
