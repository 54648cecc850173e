"""NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target bytes of text that a task processes at once. Larger documents are not split across blocks.
BLOCK_BYTES = 4 * 2**20


def split_by_size(sizes: np.ndarray, block_size: int) -> Iterator[slice]:
    """Yield slices that group consecutive rows into balanced blocks of up to about ``block_size``."""
    if len(sizes):
        ends = np.cumsum(sizes + 1, dtype=np.int64)
        block_ids = (ends - 1) * -(-ends[-1] // block_size) // ends[-1]
        starts = find_run_starts(block_ids).tolist()
        yield from map(slice, starts, [*starts[1:], len(sizes)])


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices that group ``texts`` into blocks by byte length, using :func:`split_by_size`."""
    return split_by_size(pc.binary_length(texts).to_numpy(), block_bytes)


def iter_document_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split each batch of documents into blocks using :func:`iter_text_blocks`."""
    for batch in batches:
        for block in iter_text_blocks(batch["text"], block_bytes):
            yield batch[block]


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and each row where any of ``columns`` changes value."""
    is_run_start = np.ones(len(columns[0]), dtype=bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data``, with ``offsets`` given in elements."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(log_odds, -50, 50)))
