import random
import re

import pytest

from scansift.frames import create_local_df
from scansift.llm.queries import url_verdicts
from scansift.llm.url_filter import (
    ALLOW,
    BLOCK,
    index_rules,
    apply_url_rules,
    pattern_rule,
    site_rule,
)
from tests.llm.corpus import assert_passed_through, plan_of, with_conflicting_columns

# Synthetic URLs mapped to the expected (host, path, site rule, verdict, pattern).
CASES = {
    None: ("", "", None, ALLOW, None),
    "": ("", "", None, ALLOW, None),
    "a.net/x": ("", "", None, ALLOW, None),
    "http://a.net": ("a.net", "", None, ALLOW, None),
    "http://a.net?q=/x": ("a.net", "", None, ALLOW, None),
    "http://NET/": ("net", "/", "net/", BLOCK, None),
    "http://internet/": ("internet", "/", None, ALLOW, None),
    "http://a.net:80/": ("a.net:80", "/", None, ALLOW, None),
    "x://É.Example.NET/en/#/de/": (
        "É.example.net",
        "/en/",
        "example.net/en/",
        ALLOW,
        None,
    ),
    "x://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK, None),
    "x://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK, None),
    "x://example.com/de/\n1?u=y://b": (
        "example.com",
        "/de/\n1",
        "example.com/de/",
        BLOCK,
        None,
    ),
    "x://a.com/b.net/": ("a.com", "/b.net/", None, ALLOW, None),
    "x://casino-win.org/fr/": ("casino-win.org", "/fr/", "org/fr/", ALLOW, None),
    "x://casino-win.org/en/": ("casino-win.org", "/en/", None, BLOCK, "^casino^"),
    "x://roads.org/casino/": ("roads.org", "/casino/", None, ALLOW, None),
    f"x://a.org{'/b' * 9000}.exe": (
        "a.org",
        f"{'/b' * 9000}.exe",
        None,
        BLOCK,
        ".exe|",
    ),
}


def make_pages(spark, urls):
    return create_local_df(spark, enumerate(urls), "page_id long, url string")


def test_query_returns_expected_verdicts(spark, tmp_path):
    make_pages(spark, CASES).write.parquet(f"{tmp_path}/pages.parquet")
    result_df = url_verdicts(spark, str(tmp_path))
    assert [row[1:] for row in sorted(result_df.collect())] == list(CASES.values())
    assert "Exchange" not in plan_of(result_df)


def test_indexed_lookup_matches_brute_force(spark):
    rng = random.Random(2)

    def make_random_string(parts, max_parts):
        return "".join(rng.choices(parts, k=rng.randint(3, max_parts)))

    literals = ["a", "b", "ab", ".", "/", "-"]
    verdicts = [ALLOW, BLOCK]
    patterns = sorted(
        (make_random_string([*literals, *"*^|"], 7) for _ in range(150)),
        key=lambda pattern: sum(character not in "*^|" for character in pattern),
    )
    rules = [
        pattern_rule(rng.choice(verdicts), p, n % 3 == 0, n)
        for n, p in enumerate(patterns)
    ]
    rules += [
        site_rule(BLOCK, "b.a", f"/{make_random_string(literals, 3)}", priority=n)
        for n in range(200, 220)
    ]
    urls = [
        f"x://{rng.choice(['', 'b.a/', 'ab.a/'])}{make_random_string(literals, 9)}"
        for _ in range(1500)
    ]
    results = apply_url_rules(make_pages(spark, urls), rules).collect()
    for row in results:
        matches = [
            (r.name, r.verdict)
            for r in rules
            if re.search(r.regex, row.host + row.path)
        ]
        assert (row.rule, row.verdict) == [(None, ALLOW), *matches][-1]
    assert len({row.rule for row in results}) > 30


def test_indexes_rule_by_rarest_complete_token():
    rules = [site_rule(BLOCK, "shop.com", "/en/it"), pattern_rule(BLOCK, "track*.gif")]
    assert index_rules(rules, {"com": 900, "en": 500, "shop": 3}) == {
        "shop": [0],
        "": [1],
    }


def test_block_rule_wins_tie_for_each_duplicate_row(spark):
    rules = [
        site_rule(ALLOW, "a.b", "/"),
        site_rule(BLOCK, "b", "/cd"),
        site_rule(ALLOW, "a.b", "/"),
    ]
    duplicates_df = create_local_df(
        spark, [(None, "x://a.b/cd")] * 2, "page_id long, url string"
    )
    result_df = apply_url_rules(with_conflicting_columns(duplicates_df), rules)
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [
        ("b/cd", BLOCK)
    ] * 2
    assert_passed_through(result_df, "host rule verdict")


def test_handles_empty_rules_and_empty_input(spark):
    assert (
        apply_url_rules(make_pages(spark, ["x://a"]), [], default=BLOCK).first().verdict
        == BLOCK
    )
    assert (
        apply_url_rules(make_pages(spark, []), [site_rule(BLOCK, "a.b")]).count() == 0
    )


def test_unknown_verdict_raises_value_error():
    with pytest.raises(ValueError, match="verdict"):
        site_rule("maybe", "a.b")
