"""Compare queries with pure-Python reference implementations on ties, nulls and duplicates."""

import csv
import math
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cached_property
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from scansift.queries.catalog import discover_queries
from tests.helpers import (
    assert_same_rows,
    reference_bucket,
    reference_top_ports,
    port_set,
)
from tests.made_up_tables import HEADER, START, make_edge_case_tables, write_tables

DEFINITIONS = {}


def definition(function):
    DEFINITIONS[function.__name__] = function
    return function


def make_tables_with_boundary_rows() -> dict[str, list[dict]]:
    """Return the edge-case tables plus synthetic rows that fall exactly on query thresholds."""
    tables = make_edge_case_tables()
    # A 100-row cluster: 20% labelled, 50% with e1, 25% with both e1 and e2, and one outlier.
    port_strings = (
        ["edge-e1-e2"] * 25 + ["edge-e1-e3"] * 24 + ["edge-e1-nobody"] + ["edge"] * 50
    )
    sweep_ports = [
        *range(5000, 5100),
        *range(5101, 5200),
        "05100",
        *range(65436, 65537),
    ]
    null_row = dict.fromkeys(tables["scanner_profiles"][0])
    tables["port_centers"].append({"cluster_id": 70, "port": "edge", "weight": 1.0})
    tables["scanner_profiles"] += [
        null_row
        | {
            "scanner_id": n,
            "ports_scanned_str": port_string,
            "mirai": n % 5 == 0 or None,
        }
        for n, port_string in enumerate(
            [*port_strings, "-".join(map(str, sweep_ports[::-1]))]
        )
    ]
    # A baseline week of 14 scanners, then exactly 3x the daily mean (s1) or one above that (s2).
    surges = [(1, "s1-s2")] * 14 + [(8, "s1-s2")] * 6 + [(8, "s2")]
    tables["profile_feed"] += [
        null_row
        | {"report_id": -n, "scanner_id": n, "ports_scanned_str": port_string}
        | dict.fromkeys(["seen_at", "sent_at"], START + timedelta(days=day))
        for n, (day, port_string) in enumerate(surges, start=1)
    ]
    return tables


class Tables:
    def __init__(self, tables: dict[str, list[dict]]) -> None:
        self.lines = tables["profile_lines"]
        self.centers = defaultdict(dict)
        for row in tables["port_centers"]:
            self.centers[row["cluster_id"]][row["port"]] = row["weight"]
        self.model_ports = {row["port"] for row in tables["port_centers"]}
        self.rows = [self._assigned(row) for row in tables["scanner_profiles"]]
        deduped = {
            row["report_id"]: row for row in tables["profile_feed"] if row["seen_at"]
        }
        self.reports = [
            self._assigned(r) | {"day": r["seen_at"].date()} for r in deduped.values()
        ]

    def _assigned(self, row: dict) -> dict:
        ports = port_set(row)
        distance, cluster = min(
            (
                sum(((p in ports) - center.get(p, 0)) ** 2 for p in self.model_ports),
                cluster,
            )
            for cluster, center in self.centers.items()
        )
        return row | {"ports": ports, "cluster": cluster, "distance": distance}

    @cached_property
    def clusters(self) -> dict[int, list[dict]]:
        return group_rows(self.rows, "cluster")

    @cached_property
    def daily_ports(self) -> dict:
        """Map each day to one row per scanner, holding the union of its reported ports."""
        return {
            day: [
                {
                    "ports": frozenset().union(
                        *(report["ports"] for report in scanner_reports)
                    )
                }
                for scanner_reports in group_rows(reports, "scanner_id").values()
            ]
            for day, reports in group_rows(self.reports, "day").items()
        }


def group_rows(rows, column: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def filter_rows_with_ports(rows, *ports) -> list[dict]:
    return [row for row in rows if row["ports"].issuperset(ports)]


def labelled(rows) -> int:
    return sum(row["mirai"] is True for row in rows)


def rank_ports(rows) -> list[tuple[str, int]]:
    counts = Counter(port for row in rows for port in row["ports"])
    return sorted(counts.items(), key=lambda item: (-item[1], item[0]))


def frequent(rows, min_count: float, size: int) -> dict[tuple, int]:
    common = {port for port, count in rank_ports(rows) if count >= min_count}
    itemsets = Counter(
        s for row in rows for s in combinations(sorted(row["ports"] & common), size)
    )
    return {ports: count for ports, count in itemsets.items() if count >= min_count}


def values(row: dict, columns: str) -> list:
    return [row[column] for column in columns.split()]


@definition
def filter_by_ports(t):
    for target in ("23", "23-2323", "22-445-3389"):
        for row in filter_rows_with_ports(t.rows, *target.split("-")):
            yield target, *values(row, "scanner_id country")


@definition
def describe_columns(t):
    for name in ("packets", "numports"):
        non_null = [row[name] for row in t.rows if row[name] is not None]
        moments = statistics.fmean(non_null), statistics.stdev(non_null)
        yield name, len(non_null), *moments, min(non_null), max(non_null)


@definition
def scanner_totals(t):
    ranked_ports = rank_ports(t.rows)
    frequent_ports = frequent(t.rows, len(t.rows) / 200, 1)
    yield len(t.rows), labelled(t.rows), len(ranked_ports), len(
        frequent_ports
    ), *ranked_ports[0]


@definition
def busiest_scanners(t):
    valid_rows = [row for row in t.rows if row["packets"] is not None]
    valid_rows.sort(key=lambda row: (-row["packets"], row["scanner_id"]))
    for rank, row in enumerate(valid_rows[:30], start=1):
        yield rank, *values(row, "scanner_id packets ports_scanned_str")


@definition
def top_ports(t):
    uncovered = t.rows
    for rank, (port, count) in enumerate(rank_ports(t.rows)[:50], start=1):
        uncovered = [row for row in uncovered if port not in row["ports"]]
        yield rank, port, count, len(t.rows) - len(uncovered)


@definition
def greedy_port_cover(t):
    uncovered = t.rows
    for step in range(1, 51):
        for port, marginal_gain in rank_ports(uncovered)[:1]:
            uncovered = [row for row in uncovered if port not in row["ports"]]
            yield step, port, marginal_gain, len(t.rows) - len(uncovered)


@definition
def port_families(t):
    counts = dict(rank_ports(t.rows))
    adjacency = defaultdict(set)
    for (a, b), pair_count in frequent(t.rows, 5, 2).items():
        if 10 * pair_count >= counts[a] + counts[b] - pair_count:
            adjacency[a].add(b)
            adjacency[b].add(a)
    for port, neighbors in adjacency.items():
        component = {port}
        for _ in adjacency:
            component = component.union(*(adjacency[member] for member in component))
        yield port, len(neighbors), min(component), len(component)


@definition
def port_correlation_matrix(t):
    flags = {
        port: [port in row["ports"] for row in t.rows]
        for port in reference_top_ports(t.rows)
    }
    for a, b in combinations(sorted(flags), 2):
        yield a, b, len(filter_rows_with_ports(t.rows, a, b)), float(
            np.corrcoef(flags[a], flags[b])[0, 1]
        )


@definition
def port_sweep_ranges(t):
    port_to_number = {str(number): number for number in range(65536)}
    for row in {row["scanner_id"]: row for row in t.rows}.values():
        numbers = sorted(
            port_to_number[port] for port in row["ports"] if port in port_to_number
        )
        runs = groupby(enumerate(numbers), key=lambda item: item[1] - item[0])
        sweeps = [run for _, items in runs if len(run := [n for _, n in items]) >= 100]
        non_sweep_count = len(numbers) - sum(map(len, sweeps))
        for run in sweeps:
            yield row["scanner_id"], run[0], run[-1], non_sweep_count, *values(
                row, "mirai country"
            )


@definition
def frequent_sets_any_size(t):
    counts = {
        s: n
        for k in range(1, 9)
        for s, n in frequent(t.rows, len(t.rows) / 100, k).items()
    }
    for ports, count in counts.items():
        superset_counts = [n for other, n in counts.items() if set(ports) < set(other)]
        yield "-".join(ports), len(
            ports
        ), count, count not in superset_counts, not superset_counts


@definition
def mirai_rich_port_sets(t):
    base_rate = labelled(t.rows) / len(t.rows)
    for size in (1, 2, 3):
        for ports, count in frequent(t.rows, len(t.rows) / 200, size).items():
            if (
                5 * (positives := labelled(filter_rows_with_ports(t.rows, *ports)))
                > count
            ):
                yield "-".join(
                    ports
                ), count, positives, positives / count, positives / count / base_rate


@definition
def cluster_members(t):
    for row in t.clusters[0]:
        yield values(row, "scanner_id ports_scanned_str packets mirai country")


@definition
def cluster_sizes(t):
    for cluster in t.centers:
        members = t.clusters.get(cluster, [])
        yield cluster, len(members), math.fsum(row["distance"] for row in members)


@definition
def cluster_centers(t):
    for cluster, members in t.clusters.items():
        for port in t.model_ports:
            yield cluster, port, len(filter_rows_with_ports(members, port)) / len(
                members
            )


def count_by_country(rows) -> list[tuple]:
    counts = Counter(row["country"] for row in rows)
    return sorted(counts.items(), key=lambda item: (-item[1], item[0] is None, item[0]))


@definition
def cluster_country_distribution(t):
    for rank, country_and_count in enumerate(count_by_country(t.clusters[12]), start=1):
        yield rank, *country_and_count


@definition
def flagged_cluster_countries(t):
    global_counts = dict(count_by_country(t.rows))
    for cluster, members in t.clusters.items():
        if 5 * labelled(members) > len(members):
            cluster_counts = count_by_country(
                row for row in members if row["country"] is not None
            )
            for rank, (country, count) in enumerate(cluster_counts[:5], start=1):
                share = count / len(members)
                global_share = global_counts[country] / len(t.rows)
                yield cluster, rank, country, count, share, share / global_share


@definition
def cluster_notable_ports(t):
    for cluster, members in t.clusters.items():
        notable = [
            port for port, count in rank_ports(members) if 2 * count >= len(members)
        ]
        yield cluster, len(members), labelled(members) / len(members), "-".join(
            notable[:3]
        )


@definition
def cluster_signature_pairs(t):
    for cluster, members in t.clusters.items():
        for pair, count in frequent(members, max(5, len(members) / 4), 2).items():
            yield cluster, *pair, count, count / len(members), count / len(
                filter_rows_with_ports(t.rows, *pair)
            )


@definition
def cluster_outliers(t):
    for members in t.clusters.values():
        cutoff = sorted(row["distance"] for row in members)[-1 - len(members) // 100]
        for row in members:
            if row["distance"] > cutoff:
                yield *values(row, "scanner_id cluster distance"), cutoff


@definition
def unlabelled_suspects(t):
    for members in t.clusters.values():
        if 5 * (positives := labelled(members)) > len(members):
            for row in (row for row in members if not row["mirai"]):
                ratio = positives / len(members)
                yield *values(row, "scanner_id mirai cluster"), ratio, row["distance"]


@definition
def flag_threshold_curve(t):
    for percent in range(0, 100, 5):
        flagged = [
            rows
            for rows in t.clusters.values()
            if 100 * labelled(rows) > percent * len(rows)
        ]
        size = sum(map(len, flagged))
        true_positives = sum(map(labelled, flagged))
        precision = true_positives / size if size else None
        yield percent, len(
            flagged
        ), size, true_positives, precision, true_positives / labelled(t.rows)


@definition
def cluster_transitions(t):
    transitions = Counter()
    for scanner_reports in group_rows(t.reports, "scanner_id").values():
        sorted_reports = sorted(
            scanner_reports, key=lambda report: values(report, "seen_at report_id")
        )
        transitions.update(pairwise(report["cluster"] for report in sorted_reports))
    for (src, dst), count in transitions.items():
        yield src, dst, count, count / sum(
            n for pair, n in transitions.items() if pair[0] == src
        )


@definition
def daily_port_surges(t):
    for day, scanners in t.daily_ports.items():
        prior_week = [
            row
            for n in range(1, 8)
            for row in t.daily_ports.get(day - timedelta(n), [])
        ]
        for (port,), count in frequent(
            scanners, max(5, len(scanners) / 100), 1
        ).items():
            prior_count = len(filter_rows_with_ports(prior_week, port))
            if day >= min(t.daily_ports) + timedelta(7) and 7 * count > 3 * prior_count:
                yield day, port, count, prior_count / 7


@definition
def emerging_port_pairs(t):
    for day, scanners in t.daily_ports.items():
        for pair, count in frequent(scanners, max(5, len(scanners) / 200), 2).items():
            if count * len(t.rows) > 3 * (
                baseline := len(filter_rows_with_ports(t.rows, *pair))
            ) * len(scanners):
                yield day, *pair, count, count / len(scanners), baseline / len(t.rows)


@definition
def vocabulary_drift(t):
    base = set(reference_top_ports(t.rows))
    for day, reports in group_rows(t.reports, "day").items():
        top = set(reference_top_ports(reports))
        covered = sum(bool(r["ports"] & base) for r in reports)
        yield day, len(reports), covered, "-".join(sorted(top - base)), "-".join(
            sorted(base - top)
        )


@definition
def scanner_retention(t):
    cohorts = defaultdict(list)
    for scanner_reports in group_rows(t.reports, "scanner_id").values():
        days = group_rows(scanner_reports, "day")
        cohorts[min(days), labelled(days[min(days)]) > 0].append(set(days))
    for cohort, members in cohorts.items():
        for day in (day for day in t.daily_ports if day >= cohort[0]):
            retained = sum(max(days) >= day for days in members)
            yield *cohort, day, len(members), sum(
                day in days for days in members
            ), retained


@definition
def audit_profiles(t):
    valid_ports = set(map(str, range(65536)))
    defects = Counter(repeated_row=len(t.rows) - len(group_rows(t.rows, "scanner_id")))
    for row in t.rows:
        text, ports, packets, lifetime = values(
            row, "ports_scanned_str ports packets lifetime"
        )
        tokens = text.split("-") if text else []
        defects.update(
            no_ports=not ports,
            empty_piece="" in tokens,
            repeated_port=len(tokens) - tokens.count("") > len(ports),
            invalid_port=not ports <= valid_ports,
            numports_mismatch=row["numports"] != len(ports),
            packets_null=packets is None,
            packets_out_of_range=packets is not None
            and reference_bucket(packets) is None,
            lifetime_unusable=lifetime is None or not math.isfinite(lifetime),
            label_null=row["mirai"] is None,
        )
    return defects.items()


@definition
def country_bucket_summary(t):
    groups = defaultdict(list)
    for row in t.rows:
        for level in ("country_bucket", "country", "bucket", "total"):
            country = row["country"] if "country" in level else None
            bucket = reference_bucket(row["packets"]) if "bucket" in level else None
            groups[level, country, bucket].append(row)
    for key, rows in groups.items():
        byte_counts = [row["bytes"] for row in rows if row["bytes"] is not None]
        yield *key, len(rows), labelled(rows), sum(byte_counts) if byte_counts else None


@definition
def infer_profile_csv_types(t):
    patterns = {
        "bigint": r"-?\d{1,18}",
        "double": r"-?\d{1,18}(\.\d+)?",
        "boolean": "(?i)true|false",
    }

    def parse_fields(line: str) -> list[str]:
        is_well_formed = re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)*', f"{line},")
        return next(csv.reader([line])) if is_well_formed else []

    for file, lines in group_rows(t.lines, "file_name").items():
        rows = {row["line_no"]: parse_fields(row["line"]) for row in lines}
        header = rows.pop(1, [])
        if any(
            [name.lower() for name in header].count(n) != 1
            for n in HEADER.lower().split(",")
        ):
            continue
        for position, name in enumerate(header):
            column = [row[position] for row in rows.values() if len(row) == len(header)]
            can_infer = any(column) and name.lower() != "ports_scanned_str"
            matching_types = (
                dtype
                for dtype, pattern in patterns.items()
                if can_infer
                and all(re.fullmatch(pattern, value, re.A) for value in column if value)
            )
            yield file, position + 1, name, next(
                matching_types, "string"
            ), column.count("")


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> tuple[str, Tables]:
    rows = make_tables_with_boundary_rows()
    return write_tables(tmp_path_factory.mktemp("borderline"), rows), Tables(rows)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_reference_implementation(spark, tables, name):
    data_dir, reference_tables = tables
    expected = list(DEFINITIONS[name](reference_tables))
    assert expected
    assert_same_rows(discover_queries()[name](spark, data_dir), expected)
