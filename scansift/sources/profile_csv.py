"""Parsing and validation of the scanner profile CSV files delivered by sensors.

Functions operate on *lines*: rows of ``file_name``, ``line_no`` (1-based) and ``line``. Line 1 is
the header. Columns are matched by case-insensitive name, so files may reorder or add columns.

* A header is valid if it is correctly quoted and contains every expected column exactly once.
* A data line is well-formed if its header is valid, it is correctly quoted and it has as many
  fields as the header.
* A well-formed line is valid if it has a scanner id and every nonempty field matches its column's
  type.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scansift.functions.csv_fields import TYPE_PATTERNS, matches_type, split_fields
from scansift.operators.joins import Lookup, join_lookup
from scansift.schemas import PORTS_COLUMN, PROFILE_TYPES, SCHEMAS
from scansift.scratch import materialize, materialize_as_parquet
from scansift.sources.tables import is_parquet

ID_COLUMN = "scanner_id"
COLUMN_TYPES = {ID_COLUMN: "bigint", **PROFILE_TYPES}
ALL_COLUMNS = tuple(COLUMN_TYPES)

# Maps column names to CSV header names where the two differ.
HEADER_NAMES = {"min_unique_dests": "minuniquedests"}

STRUCTURAL_ERRORS = ("unusable_header", "blank_line", "broken_quoting", "field_count")

BLOCK_COLUMNS = ["file_name", "block", "block_bytes"]
# Unless this is set, the file split size depends on the number of executors.
MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read numbered lines from a CSV file, folder or glob, or a ``.parquet`` table of lines."""
    if is_parquet(path):
        return spark.read.schema(SCHEMAS["profile_lines"]).parquet(path)

    # Large files are split into blocks. Lines are numbered within each block, then offset by the
    # line count of earlier blocks. Both scans need the same splits, even if the executor count changes.
    if spark.conf.get(MIN_PARTITIONS_SETTING, None) is None:
        spark.conf.set(MIN_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    numbered = _read_text_blocks(spark, path).withColumn(
        "row", F.monotonically_increasing_id()
    )
    row_id = F.col("row")
    blocks = numbered.groupBy(BLOCK_COLUMNS).agg(
        F.count("*").alias("lines"), F.max(row_id).alias("last_row")
    )
    last_line = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    block_ends = Lookup.of(blocks.withColumn("last_line", last_line))
    joined = block_ends.join(
        numbered,
        BLOCK_COLUMNS,
        "left",
        block_ends.table.withColumnRenamed("lines", "count"),
    )

    offset_from_end = F.col("last_row") - row_id
    splits_match = offset_from_end.between(0, F.col("lines") - 1)
    split_error = F.raise_error(
        "The settings for splitting files changed while lines were read."
    )
    line_no = F.when(splits_match, F.col("last_line") - offset_from_end).otherwise(
        split_error
    )
    data_lines = joined.select("file_name", line_no.alias("line_no"), "line").filter(
        F.col("line_no") != 1
    )
    return materialize(read_header_lines(spark, path)).union(data_lines)


def _read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_block_length").alias("block_bytes"),
        F.col("value").alias("line"),
    )


def read_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the first line of each CSV file.

    The block filter precedes row id generation because Spark cannot push it down past that step.
    """
    first_blocks = _read_text_blocks(spark, path).filter(F.col("block") == 0)
    numbered = first_blocks.withColumn("row", F.monotonically_increasing_id())
    headers = numbered.groupBy("file_name").agg(F.min_by("line", "row").alias("line"))
    return headers.select("file_name", F.lit(1).cast("long").alias("line_no"), "line")


def _read_unnumbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV lines without a counting pass: ``line_no`` is 1 for headers and 0 otherwise.

    Each header is also duplicated as a data line, indistinguishable from a repeated header.
    """
    data_lines = _read_text_blocks(spark, path).select("file_name", F.lit(0), "line")
    return materialize(read_header_lines(spark, path)).union(data_lines)


def _with_fields(lines: DataFrame) -> DataFrame:
    # Wrap the split in explode so it is evaluated once, however many later filters use the fields.
    return lines.withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))


def _parse_valid_headers(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``names`` in each valid header and the ``positions`` of the given columns."""
    expected_names = F.lit([HEADER_NAMES.get(name, name) for name in columns])
    lowercase_names = F.col("lowered")

    def appears_once(name: Column) -> Column:
        return (
            F.size(lowercase_names) - F.size(F.array_remove(lowercase_names, name)) == 1
        )

    positions = F.transform(
        expected_names, lambda name: F.array_position(lowercase_names, name).cast("int")
    )
    return (
        _with_fields(lines.filter(F.col("line_no") == 1))
        .withColumn("lowered", F.transform("fields", lambda name: F.lower(name)))
        .filter(F.forall(expected_names, appears_once))
        .select(
            "file_name", F.col("fields").alias("names"), positions.alias("positions")
        )
    )


def _check_line_structure(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return data lines with ``fields``, ``positions`` and any structural error in ``problem``."""
    headers = (
        _parse_valid_headers(lines, columns)
        .withColumn("width", F.size("names"))
        .drop("names")
    )
    data_lines = join_lookup(
        lines.filter(F.col("line_no") != 1), headers, ["file_name"], "left"
    )
    error = (
        F.when(F.col("width").isNull(), "unusable_header")
        .when(F.col("line") == "", "blank_line")
        .when(F.col("fields").isNull(), "broken_quoting")
        .when(F.size("fields") != F.col("width"), "field_count")
    )
    return _with_fields(data_lines).withColumn("problem", error)


def parse_lines(lines: DataFrame, columns: Sequence[str] = ALL_COLUMNS) -> DataFrame:
    """Parse data lines into typed columns, setting ``problem`` to an error code on invalid lines.

    The code is one of ``STRUCTURAL_ERRORS``, ``missing_scanner_id`` or ``bad_<column>``.
    """
    raw_values = {
        name: F.nullif(F.try_element_at("fields", F.col("positions")[index]), F.lit(""))
        for index, name in enumerate(columns)
    }
    error = F.when(F.col("problem").isNotNull(), F.col("problem"))
    if ID_COLUMN in columns:
        error = error.when(F.col(ID_COLUMN).isNull(), "missing_scanner_id")
    for name in columns:
        if COLUMN_TYPES[name] in TYPE_PATTERNS:
            error = error.when(
                ~matches_type(F.col(name), COLUMN_TYPES[name]), f"bad_{name}"
            )

    is_valid = F.col("problem").isNull()
    typed_columns = (
        F.when(is_valid, F.col(c)).cast(COLUMN_TYPES[c]).alias(c) for c in columns
    )
    validated = (
        _check_line_structure(lines, columns)
        .withColumns(raw_values)
        .withColumn("problem", error)
    )
    return validated.select("file_name", "line_no", "line", "problem", *typed_columns)


class UnusableInput(ValueError):
    """Raised when the input files do not meet a job's requirements."""


@dataclass(frozen=True)
class LoadedProfiles:
    """Typed ``profiles`` parsed from the valid lines, with valid and invalid line counts."""

    profiles: DataFrame
    valid_lines: int
    invalid_lines: int
    lines: DataFrame
    columns: Sequence[str]

    def checked(self) -> "LoadedProfiles":
        """Return ``self``, or raise if the input is nonempty but no file has a valid header.

        This prevents a schema mismatch from being mistaken for a day without activity.
        """
        if self.valid_lines or self.lines.isEmpty():
            return self
        if _parse_valid_headers(self.lines, self.columns).isEmpty():
            raise UnusableInput(
                f"No file has a header that names {', '.join(self.columns)} once."
            )
        return self


def scan_csv(
    spark: SparkSession,
    path: str,
    output_columns: Sequence[str] | None = None,
    columns: Sequence[str] = ALL_COLUMNS,
) -> LoadedProfiles:
    """Parse the files once, skip and count invalid lines, and materialize ``output_columns``.

    Only ``columns`` are required and validated. Any other output columns are filled with nulls.
    """
    output_columns, is_valid = output_columns or columns, F.col("is_valid")
    null_columns = {
        name: F.lit(None).cast(COLUMN_TYPES[name])
        for name in output_columns
        if name not in columns
    }
    all_strings = not any(COLUMN_TYPES[name] in TYPE_PATTERNS for name in columns)
    is_header_like = (F.lower(columns[0]).eqNullSafe(columns[0]) & all_strings).alias(
        "like_header"
    )

    def parse_profiles(input_lines: DataFrame) -> DataFrame:
        rows = parse_lines(input_lines, columns).withColumns(null_columns)
        return rows.select(
            *output_columns, F.isnull("problem").alias("is_valid"), is_header_like
        )

    lines = (
        read_lines(spark, path)
        if is_parquet(path)
        else _read_unnumbered_lines(spark, path)
    )
    parsed = materialize_as_parquet(parse_profiles(lines))
    valid_count, invalid_count = parsed.agg(
        F.count_if(is_valid), F.count_if(~is_valid)
    ).first()
    profiles = parsed.filter(is_valid)
    headers = lines.filter(F.col("line_no") == 1)
    if not is_parquet(path):
        invalid_count -= headers.count()
        # If only string columns are validated, the duplicated header parses as a valid profile.
        if all_strings:
            header_copies = parse_profiles(
                headers.union(headers.withColumn("line_no", F.lit(0)))
            ).filter(is_valid)
            header_like_rows = materialize(
                profiles.filter("like_header").exceptAll(header_copies)
            )
            profiles = profiles.filter("not like_header").union(header_like_rows)
            copy_count = header_copies.count()
            valid_count = valid_count - copy_count
            invalid_count = invalid_count + copy_count
    return LoadedProfiles(
        profiles.select(*output_columns), valid_count, invalid_count, lines, columns
    )


def validate_files(lines: DataFrame) -> DataFrame:
    """Summarize the validation results for each file.

    Each row has ``data_lines``, ``valid``, ``bad_shape``, ``bad_value`` and ``first_bad_line``.
    """
    error = F.col("problem")
    counts = (
        parse_lines(lines)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("data_lines"),
            F.count_if(error.isNull()).alias("valid"),
            F.count_if(error.isin(*STRUCTURAL_ERRORS)).alias("bad_shape"),
            F.count_if(~error.isin(*STRUCTURAL_ERRORS)).alias("bad_value"),
            F.min(F.when(error.isNotNull(), F.col("line_no"))).alias("first_bad_line"),
        )
    )
    files_with_header = lines.filter(F.col("line_no") == 1).select("file_name")
    count_columns = ["data_lines", "valid", "bad_shape", "bad_value"]
    return counts.join(files_with_header, "file_name", "full").fillna(0, count_columns)


def infer_types(lines: DataFrame) -> DataFrame:
    """Return the ``inferred_type`` and ``empty_fields`` count for each column of each valid header.

    The type is the first of bigint, double, boolean and string that matches the column in all of the
    file's well-formed lines. Port lists are always strings, even if every value looks numeric.
    """
    bigint_bit = 1
    double_bit = 2
    boolean_bit = 4
    string_bit = 8
    field = F.col("field")
    type_bit = (
        F.when(field == "", 0)
        .when(matches_type(field, "bigint"), bigint_bit)
        .when(matches_type(field, "double"), double_bit)
        .when(matches_type(field, "boolean"), boolean_bit)
        .otherwise(string_bit)
    )
    column_stats = (
        _check_line_structure(lines, ALL_COLUMNS)
        .filter(F.col("problem").isNull())
        .select("file_name", F.posexplode("fields").alias("index", "field"))
        .groupBy("file_name", "index")
        .agg(
            F.bit_or(type_bit).alias("kinds"),
            F.count_if(field == "").alias("empty_fields"),
        )
    )
    inferred_type = (
        F.when(F.lower("column_name") == PORTS_COLUMN, "string")
        .when(F.col("kinds") == bigint_bit, "bigint")
        .when(F.col("kinds").isin(double_bit, bigint_bit | double_bit), "double")
        .when(F.col("kinds") == boolean_bit, "boolean")
        .otherwise("string")
    )
    return (
        _parse_valid_headers(lines, ALL_COLUMNS)
        .select("file_name", F.posexplode("names").alias("index", "column_name"))
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            "column_name",
            inferred_type.alias("inferred_type"),
            F.coalesce("empty_fields", F.lit(0)).alias("empty_fields"),
        )
    )
