"""Helpers for processing Arrow text batches within a task, in slices of bounded byte size."""

from collections.abc import Iterable, Iterator
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 * 2**20

_WITHOUT_ASCII_PUNCTUATION = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
# UTF-8 lead byte and width for U+0080 to U+00BF and U+2000 to U+2FFF: quotes, dashes, symbols.
_SYMBOL_BLOCKS = {0xC2: 2, 0xE2: 3}


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of an array of non-null texts, without splitting any text.

    Each slice exceeds ``size`` bytes by at most one text.
    """
    return (texts[bounds] for bounds in _iter_slice_bounds(texts, size))


def iter_batch_slices(
    batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice each batch at the boundaries that :func:`iter_text_slices` uses for ``column``."""
    return (
        batch[bounds]
        for batch in batches
        for bounds in _iter_slice_bounds(batch[column], size)
    )


def _iter_slice_bounds(texts: pa.Array, size: int) -> Iterator[slice]:
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // size
    yield from starmap(
        slice, pairwise([0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)])
    )
    # Workers are reused across tasks, and Arrow's pool would otherwise retain the freed memory.
    pa.default_memory_pool().release_unused()


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte length of each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.diff(offsets)


def replace_punctuation(texts: pa.Array) -> pa.Array:
    """Replace punctuation and symbols with spaces."""
    data, lengths = utf8_bytes(texts)
    data = np.frombuffer(
        bytearray(data).translate(_WITHOUT_ASCII_PUNCTUATION), np.uint8
    )
    for lead_byte, width in _SYMBOL_BLOCKS.items():
        data[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = ord(" ")
    offsets = np.r_[0, np.cumsum(lengths)]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def flatten(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning each element's parent row index and the elements."""
    lengths = pc.list_value_length(lists).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def encode(token_lists: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Dictionary-encode non-empty tokens, returning their row indices, codes and the dictionary."""
    row_indices, tokens = flatten(token_lists)
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_nonempty).dictionary_encode()
    return (
        row_indices[is_nonempty],
        encoded.indices.to_numpy().astype(np.int64),
        encoded.dictionary,
    )


def distinct_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate (row index, code) pairs. Codes must fit in 32 bits."""
    pairs = np.sort(row_indices << 32 | codes)
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> 32, pairs & (2**32 - 1)


def to_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.Array:
    """Group values into a list array with ``num_rows`` rows; the inverse of :func:`flatten`."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
