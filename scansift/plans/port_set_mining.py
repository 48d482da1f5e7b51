"""Itemset mining job: find ports that are frequently scanned together."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.functions.numbers import DEFAULT_SUPPORT, Support
from scansift.operators.baskets import port_ranking_order, weighted_baskets
from scansift.operators.itemsets import frequent_sets, sets_as_columns
from scansift.plans.summary import Summary
from scansift.schemas import PORTS_COLUMN
from scansift.sources.outputs import validate_output_paths, write_itemsets
from scansift.sources.profile_csv import ALL_COLUMNS, scan_csv


@dataclass(frozen=True)
class MiningSummary(Summary):
    """Mining job results. ``frequent_ports`` has ``port`` and ``scanners``, by descending count."""

    scanners: int
    invalid_lines: int
    frequent_ports: DataFrame


def run_port_set_mining(
    spark: SparkSession,
    input_path: str,
    pairs_path: str,
    triples_path: str,
    support: Support = DEFAULT_SUPPORT,
    replace: bool = False,
    columns: Sequence[str] = ALL_COLUMNS,
) -> MiningSummary:
    """Mine frequent port pairs and triples from profile CSV files and write each as text."""
    validate_output_paths(spark, [pairs_path, triples_path], replace)
    loaded = scan_csv(spark, input_path, [PORTS_COLUMN], columns).checked()
    itemsets = frequent_sets(weighted_baskets(loaded.profiles), support, max_size=3)
    write_itemsets(itemsets.filter(F.col("size") == 2), pairs_path, replace)
    write_itemsets(itemsets.filter(F.col("size") == 3), triples_path, replace)
    ports = (
        sets_as_columns(itemsets, "port")
        .select("port", "scanners")
        .orderBy(*port_ranking_order())
    )
    return MiningSummary(loaded.valid_lines, loaded.invalid_lines, ports)
