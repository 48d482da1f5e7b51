"""Column expressions for text normalization, tokenization and hashing. All run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
# All non-alphanumeric ASCII characters.
PUNCTUATION_AND_SPACE = "".join(
    chr(code) for code in range(128) if not chr(code).isalnum()
)


def text_or_empty(column: str) -> Column:
    """Return the column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.char_length(text)
    # Percent-encoding preserves non-ASCII letters and is several times faster than ``translate``.
    ascii_lowered = F.url_decode(F.lower(F.url_encode(text)))
    return F.when(is_ascii, F.lower(text)).otherwise(ascii_lowered)


def split_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Split text on ASCII separators, preserving order and dropping empty tokens."""
    # Java regexes use a lookup table for single characters but test ranges sequentially.
    char_class = "".join(f"\\x{ord(character):02x}" for character in separators)
    return F.array_remove(F.split(text, f"[{char_class}]+"), "")


def count_words(text: Column, separators: str = WHITE_SPACE) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text, separators)).cast("long")


def hash_words(words: Column) -> Column:
    """Return the XXH64 hash of each word."""
    return F.transform(words, lambda word: F.xxhash64(word))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def join_words(*words: Column) -> Column:
    """Join words, or arrays of words, with spaces."""
    return F.concat_ws(" ", *words)


def digest(*columns: Column) -> Column:
    """Hash the columns into a 16-byte join or grouping key. A null only matches another null."""
    hashes = (
        F.coalesce(F.sha2(column.cast("string"), 256), F.lit("")) for column in columns
    )
    return F.substring(F.unhex(F.sha2(F.concat_ws(",", *hashes), 256)), 1, 16)
