"""Prediction job: use association rules to predict additional ports a scanner will probe."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scansift.functions.numbers import DEFAULT_SUPPORT, Support
from scansift.operators.baskets import weighted_baskets
from scansift.operators.itemsets import association_rules, frequent_sets
from scansift.operators.prediction import predict_ports
from scansift.plans.summary import Summary
from scansift.schemas import PORTS_COLUMN, SCHEMAS
from scansift.sources.outputs import validate_output_paths, output_folder
from scansift.sources.profile_csv import scan_csv

MIN_CONFIDENCE = 0.5
RULE_SCHEMA = "antecedent array<string>, consequent string, confidence double"


@dataclass(frozen=True)
class RuleSummary(Summary):
    """Training summary. ``rules`` has the schema returned by ``association_rules``."""

    scanners: int
    unusable_lines: int
    rules: DataFrame


def train_port_rules(
    spark: SparkSession,
    input_path: str,
    rules_path: str,
    support: Support = DEFAULT_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    replace: bool = False,
) -> RuleSummary:
    """Mine and save association rules from CSV files. Only the port list column is validated.

    Fails if the input is non-empty but no file has the port column.
    """
    validate_output_paths(spark, [rules_path], replace)
    loaded = scan_csv(spark, input_path, columns=[PORTS_COLUMN]).checked()
    itemsets = frequent_sets(weighted_baskets(loaded.profiles), support, max_size=3)
    rules = association_rules(itemsets, min_confidence)
    summary = RuleSummary(loaded.valid_lines, loaded.invalid_lines, rules)
    summary.write(spark, rules_path, replace)
    return summary


def run_port_prediction(
    spark: SparkSession,
    rules_path: str,
    feed_path: str,
    output_path: str,
    replace: bool = False,
) -> DataFrame:
    """Apply saved rules to a Parquet feed, then write and return the evaluated predictions."""
    with output_folder(spark, output_path, replace) as folder:
        rules = spark.read.schema(RULE_SCHEMA).json(
            f"{rules_path}/rules", mode="FAILFAST"
        )
        feed = spark.read.schema(SCHEMAS["profile_feed"]).parquet(feed_path)
        predict_ports(feed, rules).write.parquet(folder)
    return spark.read.parquet(output_path)
