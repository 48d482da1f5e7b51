"""Small helpers for building and combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Arrow embeds it in the plan, so it needs no tasks."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``df.withColumns``, evaluating them once even if a later filter uses them.

    Spark pushes filters below a projection by duplicating expressions, but not below a generator.
    """
    struct_col = unique_column_name(df, "packed")
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    fields = {name: F.col(struct_col)[name] for name in columns}
    return (
        df.withColumn(struct_col, F.explode(F.array(values)))
        .withColumns(fields)
        .drop(struct_col)
    )
