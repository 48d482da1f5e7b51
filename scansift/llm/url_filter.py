"""Rule-based URL filtering that uses an inverted index to avoid testing every rule on every URL.

Each rule is indexed by its literal token that appears in the fewest URLs. A URL is only matched
against the regular expressions of rules indexed by its own tokens. The cost per URL is therefore
almost independent of the number of rules, and the URLs are never shuffled.

Rules match the concatenated host and path. The host extends from the first ``://`` to the next
``/``, ``?`` or ``#``, includes any port and user info, and is ASCII-lowercased. The path ends at
``?`` or ``#``.

Edge cases: a null or empty URL has an empty host and path, and long URLs are never truncated. See
:class:`UrlRule` for tie-breaking. Duplicate rows are each evaluated, and empty input produces empty
output. Other columns pass through, including nulls, unless an output column has the same name.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.frames import create_local_df, unique_column_name
from scansift.llm.text import ascii_lower, text_or_empty
from scansift.operators.joins import join_lookup

ALLOW, BLOCK = "allow", "block"
TOKEN = "[0-9A-Za-z]+"
# Index key for rules without a complete literal token. These are tested against every URL.
NO_TOKEN = ""
# Every task holds all rules in memory, so their number is capped.
MAX_RULES = 1_000_000

# Host keywords that indicate gambling, adult, pharma spam, advertising and link-farm sites.
BLOCKED_HOST_WORDS = (
    "ads",
    "adserver",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "payday",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)
# Paths without prose content: accounts, shopping carts and downloads.
BLOCKED_PATHS = (
    "/wp-admin/",
    "/wp-login.php",
    "/cgi-bin/",
    "/checkout/",
    ".exe|",
    ".torrent|",
)


@dataclass(frozen=True)
class UrlRule:
    """A rule that allows or blocks URLs whose host and path contain a match for ``regex``.

    Every matching URL must contain all ``tokens``. If several rules match, the highest ``priority``
    wins. Ties are broken by longest name, then block over allow, then name in code point order.
    """

    name: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    priority: int = 0

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}.")


def site_rule(verdict: str, host: str, path: str = "", priority: int = 1) -> UrlRule:
    """Build a rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""
    host = host.encode().lower().decode()
    regex = rf"\A(?:[^/]*\.)?{re.escape(host)}(?![^/]){re.escape(path)}"
    tokens = re.findall(TOKEN, host) + re.findall(f"({TOKEN})[^0-9A-Za-z]", path)
    return UrlRule(host + path, verdict, regex, tuple(tokens), priority)


def pattern_rule(
    verdict: str, pattern: str, host_only: bool = False, priority: int = 0
) -> UrlRule:
    """Build a rule matching ``pattern`` anywhere in the host and path, or only in the host.

    ``*`` matches any sequence of characters, ``^`` a token boundary, and ``|`` the start or end.
    All other characters are literal, and matching is case-sensitive.
    """
    end, wildcard = ("(?![^/])", "[^/]*") if host_only else (r"\Z", ".*")
    metachars = {
        "*": wildcard,
        "^": "(?:(?<![0-9A-Za-z])|(?![0-9A-Za-z]))",
        "|": rf"(?:\A|{end})",
    }
    regex = "".join(
        metachars.get(character) or re.escape(character) for character in pattern
    )
    # Skip tokens next to a wildcard or an unanchored end, as they may be part of a longer token.
    tokens = re.findall(f"(?<=[^*0-9A-Za-z]){TOKEN}(?=[^*0-9A-Za-z])", pattern)
    start = r"\A[^/]*?" if host_only else ""
    return UrlRule(pattern, verdict, start + regex, tuple(tokens), priority)


def default_block_rules() -> list[UrlRule]:
    """Return the default blocklist. Site rules take precedence over these rules."""
    return [
        *(
            pattern_rule(BLOCK, f"^{word}^", host_only=True)
            for word in BLOCKED_HOST_WORDS
        ),
        *(pattern_rule(BLOCK, path) for path in BLOCKED_PATHS),
    ]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host and path from a non-null URL. Both are empty if it has no ``://``."""
    pattern = "://([^/?#]*)([^?#]*)"
    return ascii_lower(F.regexp_extract(url, pattern, 1)), F.regexp_extract(
        url, pattern, 2
    )


def index_rules(
    rules: Sequence[UrlRule], url_counts: Mapping[str, int]
) -> dict[str, list[int]]:
    """Index each rule's position by its rarest token, ranked by URL count and then rule count."""
    rule_counts = Counter(token for rule in rules for token in set(rule.tokens))

    def frequency_key(token: str) -> tuple[int, int, str]:
        return url_counts.get(token, 0), rule_counts[token], token

    index = defaultdict(list)
    for position, rule in enumerate(rules):
        index[min(rule.tokens, key=frequency_key, default=NO_TOKEN)].append(position)
    return dict(index)


def apply_url_rules(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    default: str = ALLOW,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the name of the top-ranked matching ``rule`` and its ``verdict``.

    If no rule matches, ``rule`` is null and the verdict is ``default``. Null URLs count as empty.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"More than {MAX_RULES} rules do not fit into a task.")
    ranked_rules = sorted(
        set(rules),
        key=lambda r: (-r.priority, -len(r.name), r.verdict == ALLOW, r.name),
    )
    host, path = host_and_path(text_or_empty(url_col))
    index = index_rules(
        ranked_rules, _count_tokens(pages.select(F.concat(host, path)), ranked_rules)
    )
    matchers = [
        (rule.regex, {"rule": rule.name, "verdict": rule.verdict})
        for rule in ranked_rules
    ]
    regex_cache: dict[str, re.Pattern] = {}

    def match_url(url: str) -> dict[str, str | None]:
        tokens = {NO_TOKEN, *re.findall(TOKEN, url)}
        for position in sorted(i for token in tokens for i in index.get(token, ())):
            regex, result = matchers[position]
            if regex not in regex_cache:
                regex_cache[regex] = re.compile(regex, re.DOTALL)
            if regex_cache[regex].search(url):
                return result
        return {"rule": None, "verdict": default}

    @F.arrow_udf("rule string, verdict string")
    def match_urls(urls: pa.Array) -> pa.Array:
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        return pa.array([match_url(url) for url in urls.to_pylist()], result_type)

    match_col = unique_column_name(pages, "winner")
    return (
        pages.withColumns({"host": host, "path": path})
        .withColumn(match_col, match_urls(F.concat("host", "path")))
        .withColumns({name: F.col(match_col)[name] for name in ("rule", "verdict")})
        .drop(match_col)
    )


def _count_tokens(urls: DataFrame, rules: Sequence[UrlRule]) -> dict[str, int]:
    """Count the URLs containing each token, for rules with more than one candidate index token."""
    candidates = {
        token for rule in rules if len(set(rule.tokens)) > 1 for token in rule.tokens
    }
    candidates_df = create_local_df(urls.sparkSession, zip(candidates), "token string")
    tokens = F.array_distinct(F.regexp_extract_all("address", F.lit(TOKEN), 0))
    url_tokens = urls.toDF("address").select(F.explode(tokens).alias("token"))
    counts = (
        join_lookup(url_tokens, candidates_df, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    return dict(counts.collect())
