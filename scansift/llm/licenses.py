"""Licence detection by sentence matching (based on German, Manabe and Inoue, 2010).

Text is split into sentences, and each licensing sentence is normalised and mapped to a known
sentence id. Rules are then matched in order against sequences of ids. Each match consumes its
sequence, so BSD-3-Clause is not also reported as BSD-2-Clause, which is a prefix of it.
The scan is a single projection and needs no shuffle.

Edge cases: null or empty text has no licences, and long text is never truncated. If several
patterns or rules match, the first in the rulebook takes precedence. Duplicate rows are each
scanned, and empty input produces empty output. Other columns pass through unchanged, including
nulls, unless their names collide with an output column.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import with_columns_no_pushdown
from scansift.llm.license_rules import COMMON_LICENSES, TERMS, Rulebook
from scansift.llm.text import let, text_or_empty

UNKNOWN = "unknown"

# Sentences end at terminal punctuation (except in "v. 2.0"), at a blank line, or before a line that
# starts a notice or numbered clause. Other line breaks are treated as line wrapping.
SENTENCE_START = r"Copyright|SPDX|Licen[cs]ed|Released|This|All rights|Permission|Redistr|\d[.)] [A-Z]"
SENTENCE_END = rf"[.!?](?<!\bv\.)\s|\n[ \t\r#*/-]*+(?=\n|{SENTENCE_START})"
# Regex replacements that normalise spelling variants, applied in order to a lower-cased sentence.
NORMALIZATION_RULES = (
    (r"[^a-z0-9]+", " "),
    ("licenc", "licens"),
    (r"\bversion\b", "v"),
    (r"(?<=gpl)v(?=\d)", " v"),
)


def scan_licenses(
    docs: DataFrame, rulebook: Rulebook = COMMON_LICENSES, text_col: str = "text"
) -> DataFrame:
    """Add columns describing the licences detected in each document.

    - ``sentence_ids``: its licensing sentences in order, ``unknown`` for those not in the rulebook;
    - ``licenses``: the sorted, distinct licences detected;
    - ``terms``: the most restrictive licence category, or null if no licence is detected.

    Text without licensing sentences, including null text, gets two empty arrays. An unknown
    sentence inside a licence text may change its meaning, so it prevents that rule from matching.
    """
    matched_rules = _match_rules(F.col("sentence_ids"), rulebook)
    strictest_rank = F.array_min(F.col("licenses")["rank"])
    return (
        with_columns_no_pushdown(
            docs, {"sentence_ids": sentence_ids(text_or_empty(text_col), rulebook)}
        )
        .withColumn("licenses", matched_rules)
        .withColumns(
            {
                "licenses": F.array_sort(
                    F.array_distinct(F.col("licenses")["license"])
                ),
                "terms": F.get(F.lit(list(TERMS)), strictest_rank),
            }
        )
    )


def sentence_ids(text: Column, rulebook: Rulebook) -> Column:
    """Return the ids of the licensing sentences in order. ``text`` must not be null."""

    def has_keyword(sentence: Column) -> Column:
        return reduce(
            operator.or_, (sentence.contains(word) for word in rulebook.keywords)
        )

    def normalize(sentence: Column) -> Column:
        return reduce(
            lambda acc, rule: F.regexp_replace(acc, *rule),
            NORMALIZATION_RULES,
            sentence,
        )

    def classify(sentence: Column) -> Column:
        matches = (
            F.when(sentence.rlike(rf"\b(?:{pattern})\b"), name)
            for name, pattern in rulebook.sentences.items()
        )
        return F.coalesce(
            *matches, F.when(sentence.rlike(rulebook.suspicious), UNKNOWN)
        )

    sentences = F.transform(
        F.split(text, SENTENCE_END), lambda sentence: F.lower(sentence)
    )
    candidates = F.transform(F.filter(sentences, has_keyword), normalize)
    ids = F.array_compact(F.transform(candidates, classify))
    return F.when(let(F.lower(text), has_keyword), ids).otherwise(F.array())


def _match_rules(ids: Column, rulebook: Rulebook) -> Column:
    """Return the rules that match the sentence ids, as structs with ``license`` and ``rank``."""
    rules = F.array(
        *(
            F.struct(
                F.lit("".join(f"<{name}>" for name in rule.sentences)).alias("run"),
                F.lit(rule.license).alias("license"),
                F.lit(TERMS.index(rule.terms)).alias("rank"),
                F.lit(rule.fallback).alias("fallback"),
            )
            for rule in rulebook.rules
        )
    )
    no_matches = F.slice(rules, 1, 0)

    def make_state(unmatched: Column, matches: Column) -> Column:
        return F.struct(unmatched.alias("unclaimed"), matches.alias("found"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        unmatched = acc["unclaimed"]
        matches = acc["found"]
        is_match = unmatched.contains(rule["run"]) & (
            ~rule["fallback"] | (F.size(matches) == 0)
        )
        remaining = F.replace(unmatched, rule["run"], F.lit("<>"))
        return F.when(
            is_match, make_state(remaining, F.concat(matches, F.array(rule)))
        ).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    matched_rules = F.aggregate(rules, make_state(sequence, no_matches), apply_rule)[
        "found"
    ]
    return F.when(F.size(ids) > 0, matched_rules).otherwise(no_matches)
