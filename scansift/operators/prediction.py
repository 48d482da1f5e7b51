"""Predicting a scanner's future ports from its first report using association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scansift.functions.ports import split_ports
from scansift.operators.baskets import keep_ports
from scansift.operators.feed import with_event_date
from scansift.operators.joins import join_lookup
from scansift.operators.selection import with_ports
from scansift.schemas import PORTS_COLUMN
from scansift.scratch import materialize


def predict_ports(feed: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply rules to each scanner's first report and return each predicted ``port`` not in it.

    Rules have an ``antecedent`` of one or two ports, a ``consequent`` and a ``confidence``. The
    highest confidence is returned for each prediction. ``confirmed`` indicates whether a later
    report contains the port, and is null if there are no later reports. Reports are ordered by
    ``seen_at`` and ``report_id``; those with a null ``seen_at`` are skipped.
    """
    reports = with_event_date(feed)
    rules = materialize(rules)
    first_ports = F.min(F.struct("seen_at", "report_id", PORTS_COLUMN))[PORTS_COLUMN]
    has_later_report = (F.min("report_id") < F.max("report_id")).alias("returns")
    first_reports = reports.groupBy("scanner_id").agg(
        split_ports(first_ports).alias("ports"), has_later_report
    )
    rule_port = F.explode(F.array_append("antecedent", F.col("consequent"))).alias(
        "port"
    )
    scanners = materialize(keep_ports(first_reports, rules.select(rule_port)))
    pattern_predictions = _apply_rules(scanners.select("ports").distinct(), rules)
    predictions = join_lookup(scanners, pattern_predictions, ["ports"])

    # Predicted ports never appear in the first report, so any report containing one is later.
    consequents = rules.select(F.col("consequent").alias("port"))
    report_ports = keep_ports(
        with_ports(reports).select("scanner_id", "ports"), consequents
    )
    observed = report_ports.select(
        "scanner_id", F.explode("ports").alias("port"), F.lit(True).alias("seen")
    )
    confirmed = F.when(F.col("returns"), F.col("seen").isNotNull()).alias("confirmed")
    return predictions.join(observed.distinct(), ["scanner_id", "port"], "left").select(
        "scanner_id", "port", "confidence", confirmed
    )


def _apply_rules(patterns: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the predicted ports and their highest confidence for each distinct ``ports`` array."""
    exploded = patterns.withColumn("lead", F.explode("ports"))
    return (
        join_lookup(
            exploded, rules.withColumn("lead", F.col("antecedent")[0]), ["lead"]
        )
        .filter(F.array_contains("ports", F.element_at("antecedent", -1)))
        .filter(~F.array_contains("ports", F.col("consequent")))
        .groupBy("ports", F.col("consequent").alias("port"))
        .agg(F.max("confidence").alias("confidence"))
    )
