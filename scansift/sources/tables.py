"""Readers for input tables stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from scansift.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def is_parquet(path: str) -> bool:
    """Return whether a file or directory path has a ``.parquet`` extension."""
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one day of profiles, with one row per scanner."""
    return read_table(spark, data_dir, "scanner_profiles")


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sensor reports for subsequent days, including redeliveries."""
    return read_table(spark, data_dir, "profile_feed")
