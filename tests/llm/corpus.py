"""Small synthetic corpora and plain-Python tokenization helpers."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.frames import create_local_df

SYLLABLES = ["ba", "ko", "ri", "tu", "me", "sa", "lo", "vi", "né", "du", "an", "er"]
FUNCTION_WORDS = ["the", "of", "and", "a", "to", "in"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept size shard slot fingerprint group count key hash rule verdict host licenses terms "
    "n_words spans contaminated copies rows draw id token words training identity "
    "_words _text _found _identity _stays _copies _copy _size _range _row _piece _salt _winner"
).split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate multiline text made of synthetic sentences."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        content_word = "".join(rng.choices(SYLLABLES, k=rng.randint(2, 3)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else content_word
        separator = (
            ".\n" if position % 30 == 29 else ". " if position % 10 == 9 else " "
        )
        return (word.capitalize() if position % 10 == 0 else word) + separator

    return "".join(map(generate_word, range(num_words))).strip()


def generate_low_quality_text(seed: int, num_words: int) -> str:
    """Generate text with one of four quality defects, selected by the seed."""
    tokens = generate_prose(seed, num_words).split()
    return [
        " ".join(f"{token.upper()}!!" for token in tokens),
        " ".join(f"{token}###" for token in tokens),
        " | ".join(tokens),
        " ".join(tokens[position // 40] for position in range(num_words)),
    ][seed % 4]


def make_edge_case_rows() -> list[tuple]:
    """Return documents covering nulls in every column, empty and long text, ties and duplicates."""
    return [
        (9001, None, "web"),
        (9002, "", "web"),
        (9003, " \t\n\x0b\x0c\r ", None),
        (9004, "One", "books"),
        (9005, "ÉCOLE İstanbul ΣΟΦΟΣ 𝒳😀 no\u00a0break\x1csep K", "Books"),
        (9006, generate_prose(1, 20_000), "web"),
        (9007, "x" * 3000, "web"),
        (9008, "again and again " * 500, None),
        (9009, generate_prose(2, 80), "books"),
        (9009, generate_prose(2, 80), "books"),
        (9009, generate_prose(3, 70), "books"),
        (9010, generate_prose(2, 80), "web"),
        (None, generate_prose(4, 60), "web"),
        (None, None, None),
    ]


def make_documents(spark, rows) -> DataFrame:
    """Build a documents DataFrame from rows of ID, text and optional source."""
    padded_rows = [(*row, "web")[:3] for row in rows]
    return create_local_df(
        spark, padded_rows, "doc_id long, text string, source string"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting or edge-case names and types, holding the sentinel "own"."""
    edge_cases = {"a.b": F.lit("own"), "tags": F.create_map(F.lit("own"), F.lit(1))}
    return df.withColumns(
        {name: F.lit("own") for name in CONFLICTING_COLUMNS} | edge_cases
    )


def assert_passed_through(result: DataFrame, replaced: str = "") -> None:
    """Assert that each conflicting column appears once and only those in ``replaced`` changed."""
    assert len(set(result.columns)) == len(result.columns)
    for row in result.collect():
        assert {
            name for name in [*CONFLICTING_COLUMNS, "a.b"] if row[name] != "own"
        } == set(replaced.split())


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sort_rows(rows) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
