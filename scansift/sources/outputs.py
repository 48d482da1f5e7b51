"""Readers and writers for job outputs: port itemsets, centers, saved models and cluster reports.

Output is written to a staging folder and renamed on success, so a failed write never blocks a
rerun. Writers fail if the folder exists, unless ``replace`` is set. Replacing deletes nothing: the
old folder is renamed to ``<folder>.replaced-<id>``.
"""

import json
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.frames import create_local_df
from scansift.operators.centers import CENTER_SCHEMA, CenterModel, center_coordinates
from scansift.sources.files import HadoopFileSystem

ITEMSET_SCHEMA = "ports array<string>, scanners bigint"
VOCABULARY_SCHEMA = "rank int, port string"
REPORT_TYPES = {"cluster_id": "bigint", "size": "bigint", "mirai_ratio": "double"}

# Standard CSV: embedded quotes are escaped by doubling and whitespace is preserved.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def validate_output_paths(
    spark: SparkSession, paths: Iterable[str], replace: bool
) -> None:
    """Fail fast if an output path is duplicated, or already exists and ``replace`` is not set."""
    fs = HadoopFileSystem(spark)
    folders = [path.rstrip("/") for path in paths]
    if len(set(folders)) < len(folders):
        raise ValueError(f"Each output needs a folder of its own, got {folders}.")
    existing = [folder for folder in folders if fs.exists(folder)]
    if existing and not replace:
        raise FileExistsError(f"Output exists already: {', '.join(existing)}.")


@contextmanager
def output_folder(spark: SparkSession, path: str, replace: bool) -> Iterator[str]:
    """Yield a staging folder and rename it to ``path`` if the block succeeds."""
    validate_output_paths(spark, [path], replace)
    fs = HadoopFileSystem(spark)
    path = path.rstrip("/")
    run_id = uuid.uuid4().hex[:12]
    yield f"{path}.new-{run_id}"
    if replace and fs.exists(path):
        fs.rename(path, f"{path}.replaced-{run_id}")
    fs.rename(f"{path}.new-{run_id}", path)


def write_itemsets(itemsets: DataFrame, path: str, replace: bool = False) -> None:
    """Write itemsets as JSON Lines, e.g. ``{"ports":["23","2323"],"scanners":7}``."""
    with output_folder(itemsets.sparkSession, path, replace) as folder:
        itemsets.select(F.to_json(F.struct("ports", "scanners"))).write.text(folder)


def read_itemsets(spark: SparkSession, *paths: str) -> DataFrame:
    """Read itemsets from the given folders as rows of ``ports`` and ``scanners``."""
    return spark.read.schema(ITEMSET_SCHEMA).json(list(paths), mode="FAILFAST")


def write_centers(
    spark: SparkSession, model: CenterModel, path: str, replace: bool = False
) -> None:
    """Write centers as JSON Lines with ``cluster_id``, ``features`` and ``center`` fields."""
    with output_folder(spark, path, replace) as folder:
        model.center_rows(spark).select(F.to_json(F.struct("*"))).coalesce(
            1
        ).write.text(folder)


def read_centers(spark: SparkSession, path: str) -> DataFrame:
    """Read the centers written by :func:`write_centers`."""
    return spark.read.schema(CENTER_SCHEMA).json(path, mode="FAILFAST")


def write_vocabulary(spark: SparkSession, vocabulary: Sequence[str], path: str) -> None:
    """Write the vocabulary as JSON Lines, e.g. ``{"rank": 1, "port": "23"}``."""
    lines = (
        json.dumps({"rank": rank, "port": port})
        for rank, port in enumerate(vocabulary, start=1)
    )
    HadoopFileSystem(spark).create_text(f"{path}/ports.json", "\n".join(lines))


def read_vocabulary(spark: SparkSession, path: str) -> list[str]:
    """Read the ports written by :func:`write_vocabulary`, in rank order."""
    ranked_ports = spark.read.schema(VOCABULARY_SCHEMA).json(path, mode="FAILFAST")
    return [port for _, port in sorted(ranked_ports.collect())]


def save_model(
    spark: SparkSession, model: CenterModel, path: str, replace: bool = False
) -> None:
    """Save the centers and ranked vocabulary needed for scoring to a single folder."""
    with output_folder(spark, path, replace) as folder:
        write_centers(spark, model, f"{folder}/centers")
        write_vocabulary(spark, model.space.ports, f"{folder}/vocabulary")


def load_model(spark: SparkSession, path: str) -> CenterModel:
    """Load a model saved by :func:`save_model`."""
    coordinates = center_coordinates(read_centers(spark, f"{path}/centers"))
    return CenterModel.from_weights(
        coordinates.withColumnRenamed("value", "weight"),
        vocabulary=read_vocabulary(spark, f"{path}/vocabulary"),
    )


def write_cluster_report(
    report: DataFrame, features: Sequence[str], path: str, replace: bool = False
) -> None:
    """Write ``cluster_id``, ``size``, ``mirai_ratio`` and the center to one CSV file with a header.

    The header is written as the first data row, because feature names come from the data and may
    differ only in case, while Spark column names are case-insensitive. The output has at most one
    line per cluster.
    """
    spark = report.sparkSession
    column_names = [*REPORT_TYPES, *features]
    header = create_local_df(
        spark, [(None, column_names)], "cluster_id bigint, fields array<string>"
    )
    summary_fields = F.array(*(F.col(name).cast("string") for name in REPORT_TYPES))
    rows = report.select(
        "cluster_id", F.concat(summary_fields, F.col("center").cast("array<string>"))
    )
    lines = (
        header.union(rows)
        .repartition(1)
        .sortWithinPartitions(F.asc_nulls_first("cluster_id"))
    )
    csv_df = lines.select(
        *(F.col("fields")[index] for index in range(len(column_names)))
    )
    with output_folder(spark, path, replace) as folder:
        csv_df.write.options(**CSV_OPTIONS).csv(folder)


def read_cluster_report(spark: SparkSession, path: str) -> DataFrame:
    """Read a report as ``cluster_id``, ``size``, ``mirai_ratio``, ``features`` and ``center``."""
    csv_df = spark.read.options(**CSV_OPTIONS).csv(path, multiLine=True)
    fields = F.array(*csv_df.columns)
    feature_offset = len(REPORT_TYPES)
    is_header = fields[0] == "cluster_id"
    features = list(csv_df.filter(is_header).first()[feature_offset:])
    return csv_df.filter(~is_header).select(
        *(
            fields[i].cast(dtype).alias(name)
            for i, (name, dtype) in enumerate(REPORT_TYPES.items())
        ),
        F.lit(features).cast("array<string>").alias("features"),
        F.slice(fields, feature_offset + 1, len(features))
        .cast("array<double>")
        .alias("center"),
    )
