"""Summary statistics and data quality checks for a profile table before mining or clustering."""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scansift.functions.buckets import HISTOGRAM_EDGES, bucket_index, packet_bucket
from scansift.functions.numbers import DEFAULT_SUPPORT, Support, finite
from scansift.functions.ports import is_port_number, split_raw_ports
from scansift.operators.baskets import port_counts, sum_weights, weighted_baskets
from scansift.operators.selection import with_ports
from scansift.schemas import LABEL_COLUMN, PORTS_COLUMN
from scansift.scratch import materialize

DESCRIBED_COLUMNS = ("packets", "numports")

# Column pairs checked for correlation to detect redundant features.
TRAFFIC_PAIRS = (
    ("packets", "bytes"),
    ("lifetime", "packets"),
    ("lifetime", "numports"),
    ("numports", "min_unique_dests"),
)


# Rows of a small result table, each mapping column names to global aggregate expressions.
AggregateRows = Sequence[Mapping[str, Column]]


def _as_array(rows: AggregateRows) -> Column:
    return F.array(
        *(F.struct(*(expr.alias(name) for name, expr in row.items())) for row in rows)
    )


def _aggregate_rows(df: DataFrame, rows: AggregateRows) -> DataFrame:
    """Compute multiple rows of global aggregates in a single pass."""
    return df.agg(_as_array(rows).alias("rows")).select(F.inline("rows"))


def traffic_profile(profiles: DataFrame) -> tuple[int, DataFrame, DataFrame, DataFrame]:
    """Compute the labelled scanner count, statistics, correlations and histogram in one pass."""
    tables = {
        "statistics": _description_rows(DESCRIBED_COLUMNS),
        "correlations": _correlation_rows(TRAFFIC_PAIRS, ()),
        "histogram": _histogram_rows("packets", HISTOGRAM_EDGES),
    }
    arrays = (_as_array(rows).alias(name) for name, rows in tables.items())
    summary = materialize(
        profiles.agg(F.count_if(LABEL_COLUMN).alias("labelled"), *arrays)
    )
    return summary.first()["labelled"], *(
        summary.select(F.inline(name)) for name in tables
    )


def count_matching(
    df: DataFrame, predicates: Mapping[str, Column], weight_col: str | None = None
) -> DataFrame:
    """Return each predicate's ``name`` and its count of matching ``rows``, optionally weighted."""

    def count(expr: Column) -> Column:
        return F.coalesce(
            F.sum(F.when(expr, F.col(weight_col) if weight_col else 1)), F.lit(0)
        )

    return _aggregate_rows(
        df,
        [
            {"name": F.lit(name), "rows": count(expr)}
            for name, expr in predicates.items()
        ],
    )


def describe_columns(
    df: DataFrame, columns: Sequence[str] = DESCRIBED_COLUMNS
) -> DataFrame:
    """Return each column's count, mean, sample standard deviation, min and max as numbers."""
    return _aggregate_rows(df, _description_rows(columns))


def _description_rows(columns: Sequence[str]) -> AggregateRows:
    return [
        {
            "column_name": F.lit(name),
            "n": F.count(name),
            "mean": F.avg(name),
            "stddev": F.stddev_samp(name),
            "minimum": F.min(name),
            "maximum": F.max(name),
        }
        for name in columns
    ]


def correlations(
    df: DataFrame,
    pairs: Sequence[tuple[str, str]] = TRAFFIC_PAIRS,
    null_as_zero: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Return Pearson's ``r`` and the sample size ``n`` for each column pair.

    ``r`` is null if either column is constant. For ``pairs``, rows with a null or non-finite value
    are skipped (``null_rule`` is "skip"). For ``null_as_zero``, such values are treated as 0, as
    ``DataFrame.stat.corr`` does with nulls (``null_rule`` is "zero").
    """
    return _aggregate_rows(df, _correlation_rows(pairs, null_as_zero))


def _correlation_rows(
    pairs: Sequence[tuple[str, str]], null_as_zero: Sequence[tuple[str, str]]
) -> AggregateRows:
    cases = [(*pair, "skip") for pair in pairs] + [
        (*pair, "zero") for pair in null_as_zero
    ]
    rows = []
    for x_name, y_name, rule in cases:
        values = finite(F.col(x_name)), finite(F.col(y_name))
        is_complete = values[0].isNotNull() & values[1].isNotNull()
        x, y = (
            F.when(is_complete, v) if rule == "skip" else F.nvl(v, F.lit(0.0))
            for v in values
        )
        # Comparing min and max is exact, whereas rounding can leave a constant column's variance
        # slightly above zero.
        both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        rows.append(
            {
                "x": F.lit(x_name),
                "y": F.lit(y_name),
                "null_rule": F.lit(rule),
                "n": F.count(x),
                "r": F.when(both_vary, r),
            }
        )
    return rows


def histogram(
    df: DataFrame, column: str = "packets", edges: Sequence[float] = HISTOGRAM_EDGES
) -> DataFrame:
    """Count ``scanners`` per bin, including empty bins. Out-of-range values are ignored."""
    return _aggregate_rows(df, _histogram_rows(column, edges))


def _histogram_rows(column: str, edges: Sequence[float]) -> AggregateRows:
    edge_type = "long" if all(isinstance(edge, int) for edge in edges) else "double"
    bin_index = bucket_index(F.col(column), edges)
    return [
        {
            "bin": F.lit(index),
            "lower_edge": F.lit(lower).cast(edge_type),
            "upper_edge": F.lit(upper).cast(edge_type),
            "scanners": F.count_if(bin_index == index),
        }
        for index, (lower, upper) in enumerate(pairwise(edges))
    ]


def quantile_borders(
    df: DataFrame,
    columns: Sequence[str],
    num_buckets: int = 10,
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate equal-frequency bucket boundaries for each column's ``n`` finite values.

    The ``border`` at each ``position`` is an actual column value with a rank error of at most
    ``relative_error * n``. Quantile sketches are merged, so the data is not sorted or shuffled.
    """
    probabilities = [position / num_buckets for position in range(1, num_buckets)]
    quantiles = _aggregate_rows(
        df.select(*(finite(F.col(name)).alias(name) for name in columns)),
        [
            {
                "column_name": F.lit(name),
                "n": F.count(name),
                "borders": F.percentile_approx(
                    name, probabilities, round(1 / relative_error)
                ),
            }
            for name in columns
        ],
    )
    positions = F.explode(F.sequence(F.lit(1), F.lit(num_buckets - 1)))
    return quantiles.withColumn("position", positions).select(
        "column_name",
        "position",
        "n",
        F.element_at("borders", F.col("position")).alias("border"),
    )


def scanner_totals(
    profiles: DataFrame, support: Support = DEFAULT_SUPPORT
) -> DataFrame:
    """Summarize scanners, labels, distinct and frequent ports, and the top port in one row."""
    baskets = materialize(weighted_baskets(profiles, label=LABEL_COLUMN))
    totals = sum_weights(baskets).first()
    min_count = support.min_count(F.lit(totals["scanners"]))
    port_stats = port_counts(baskets).agg(
        F.count("*").alias("distinct_ports"),
        F.count_if(F.col("scanners") >= min_count).alias("frequent_ports"),
        F.min_by("port", F.struct(-F.col("scanners"), "port")).alias("top_port"),
        F.coalesce(F.max("scanners"), F.lit(0)).alias("top_port_scanners"),
    )
    counts = (
        F.lit(count).cast("long").alias(name) for name, count in totals.asDict().items()
    )
    return port_stats.select(*counts, "*")


def audit_profiles(profiles: DataFrame) -> DataFrame:
    """Count the rows ``affected`` by each ``defect`` that would break or distort an analysis."""
    port_count = F.size("ports")
    port_checks = {
        "no_ports": port_count == 0,
        "empty_piece": (F.col(PORTS_COLUMN) != "") & F.array_contains("pieces", ""),
        "repeated_port": F.size(F.array_remove("pieces", "")) > port_count,
        "invalid_port": ~F.forall("ports", is_port_number),
        "numports_mismatch": ~F.col("numports").eqNullSafe(port_count),
    }
    value_checks = {
        "packets_null": F.col("packets").isNull(),
        "packets_out_of_range": F.col("packets").isNotNull() & packet_bucket().isNull(),
        "lifetime_unusable": finite(F.col("lifetime")).isNull(),
        "label_null": F.col(LABEL_COLUMN).isNull(),
    }
    grouped = (
        profiles.withColumns(value_checks)
        .groupBy(PORTS_COLUMN, "numports", *value_checks)
        .count()
    )
    parsed = with_ports(grouped).withColumn("pieces", split_raw_ports())
    defects = count_matching(
        parsed, port_checks | {c: F.col(c) for c in value_checks}, "count"
    )
    # Count duplicates separately so that only the id column is shuffled.
    duplicates = profiles.agg(
        F.lit("repeated_row"), F.count("*") - F.count_distinct("scanner_id")
    )
    return defects.union(duplicates).toDF("defect", "affected")


def country_bucket_summary(profiles: DataFrame) -> DataFrame:
    """Aggregate scanners, labels and bytes by country and packet bucket, with subtotals.

    ``level`` identifies the grouping set. The cube runs on pre-aggregated rows to avoid expanding
    the input table fourfold.
    """
    aggregated = profiles.groupBy("country", packet_bucket().alias("bucket")).agg(
        F.count("*").alias("scanners"),
        F.count_if(LABEL_COLUMN).alias("labelled"),
        F.sum("bytes").alias("bytes"),
    )
    levels = F.lit(["country_bucket", "country", "bucket", "total"])
    measures = ["scanners", "labelled", "bytes"]
    return (
        aggregated.cube("country", "bucket")
        .agg(
            F.grouping_id().alias("depth"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            levels[F.col("depth").cast("int")].alias("level"),
            "country",
            "bucket",
            *measures,
        )
    )
