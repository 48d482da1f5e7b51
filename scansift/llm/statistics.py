"""Language-agnostic document statistics that distinguish prose from spam, menus and noise."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scansift.llm.batches import distinct_pairs, encode, utf8_bytes

CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#*$%&|<>@=+^~_\\/{}[]",
}
SIZE_STATISTICS = ("words", "word_length", "line_length")
RATIO_STATISTICS = (
    "short_words",
    "distinct_words",
    "doubled_words",
    "repeated_phrases",
    "repeated_lines",
)
STATISTICS = (*SIZE_STATISTICS, *RATIO_STATISTICS, *CHARACTER_CLASSES)

SHORT_WORD_LETTERS = 3


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per non-null text. Text without words gets all zeros.

    Sizes are transformed with ``log(1 + size)`` and ratios with a square root to stabilise variance.
    """

    def sum_by_row(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts))

    def count_duplicates(row_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return sum_by_row(row_ids) - sum_by_row(distinct_pairs(row_ids, codes)[0])

    def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    row_ids, codes, vocabulary = encode(pc.ascii_split_whitespace(texts))
    line_row_ids, line_codes, _ = encode(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(vocabulary).to_numpy()[codes]
    num_words = sum_by_row(row_ids)
    num_lines = sum_by_row(line_row_ids)
    num_chars = sum_by_row(row_ids, word_lengths)
    repeats_previous = (row_ids[1:] == row_ids[:-1]) & (codes[1:] == codes[:-1])

    sizes = [
        num_words,
        safe_divide(num_chars, num_words),
        safe_divide(num_words, num_lines),
    ]
    ratios = [
        safe_divide(sum_by_row(row_ids, word_lengths <= SHORT_WORD_LETTERS), num_words),
        safe_divide(num_words - count_duplicates(row_ids, codes), num_words),
        safe_divide(sum_by_row(row_ids[1:], repeats_previous), num_words),
        safe_divide(count_duplicates(*_hash_trigrams(row_ids, codes)), num_words),
        safe_divide(count_duplicates(line_row_ids, line_codes), num_lines)
        * (num_words > 0),
        *safe_divide(_count_character_classes(texts), num_chars),
    ]
    return np.vstack([np.log1p(sizes), np.sqrt(ratios)]).T


def _hash_trigrams(
    row_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and a 32-bit hash of each word trigram within a text."""
    hashes = np.zeros(len(codes[2:]), np.uint64)
    for word_codes in (codes[:-2], codes[1:-1], codes[2:]):
        # Fibonacci hashing: the multiplier is 2^64 divided by the golden ratio.
        hashes = (hashes + word_codes.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    is_same_row = row_ids[:-2] == row_ids[2:]
    return row_ids[2:][is_same_row], (hashes[is_same_row] >> 32).astype(np.int64)


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters of each character class in each text."""
    class_by_byte = np.zeros(256, np.uint8)
    for class_id, chars in enumerate(CHARACTER_CLASSES.values(), start=1):
        class_by_byte[list(chars.encode())] = class_id
    data, lengths = utf8_bytes(texts)
    class_ids = class_by_byte[data]
    match_positions = np.flatnonzero(class_ids)
    row_ids = np.searchsorted(np.cumsum(lengths), match_positions, side="right")
    flat_indices = row_ids * len(CHARACTER_CLASSES) + class_ids[match_positions] - 1
    counts = np.bincount(flat_indices, minlength=len(texts) * len(CHARACTER_CLASSES))
    return counts.reshape(len(texts), len(CHARACTER_CLASSES)).T
