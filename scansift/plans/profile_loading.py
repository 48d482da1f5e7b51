"""Ingestion job: parse raw CSV lines into a typed table and quarantine invalid lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scansift.operators.joins import join_lookup
from scansift.schemas import SCHEMAS
from scansift.scratch import materialize
from scansift.sources.profile_csv import ALL_COLUMNS, parse_lines
from scansift.sources.stored_table import StoredTable

LOAD_SCHEMA = (
    "file_name string, load bigint, file_lines bigint, file_bytes bigint, "
    f"line_no bigint, line string, problem string, {SCHEMAS['scanner_profiles']}"
)
FILE_STATE = ["file_name", "file_lines", "file_bytes"]


class ProfileStore:
    """Storage for ingested profiles. Every data line goes to ``profiles`` or ``quarantine``.

    Both come from a single parse and are committed atomically with the source file names and sizes.
    A file that changes (e.g. because it was still being written) is reloaded, and the same commit
    tombstones its previous load, so no line is lost or duplicated.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = StoredTable(spark, path, LOAD_SCHEMA)

    def load(self, lines: DataFrame) -> None:
        """Ingest files that are new or whose line or byte count has changed."""
        table = self._table
        file_stats = lines.groupBy("file_name").agg(
            F.count("*").alias("file_lines"),
            F.sum(F.octet_length("line")).alias("file_bytes"),
        )
        loaded_files = self._read("files")
        if table.parts:
            file_stats = materialize(
                file_stats.join(loaded_files, FILE_STATE, "left_anti")
            )
            lines = join_lookup(
                lines, file_stats.select("file_name"), ["file_name"], "left_semi"
            )
        tombstones = loaded_files.join(file_stats, "file_name", "left_semi")

        is_valid = F.col("problem").isNull()
        parsed = parse_lines(lines).withColumns(
            {
                "line": F.when(~is_valid, F.col("line")),
                "kind": F.when(is_valid, "profiles").otherwise("quarantine"),
            }
        )
        changes = (
            parsed.unionByName(
                file_stats.withColumn("kind", F.lit("files")), allowMissingColumns=True
            )
            .withColumn("load", F.lit(table.version))
            .unionByName(tombstones.withColumn("kind", F.lit("withdrawn")))
        )
        if staged := table.stage_by(changes, "kind"):
            table.commit(
                {f"{kind}/{table.version}": folder for kind, folder in staged.items()}
            )

    def profiles(self) -> DataFrame:
        """Return valid records with ``file_name`` and the typed profile columns."""
        return self._read("profiles").select("file_name", *ALL_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return invalid data lines with ``file_name``, ``line_no``, ``line`` and ``problem``."""
        return self._read("quarantine").select(
            "file_name", "line_no", "line", "problem"
        )

    def _read(self, kind: str) -> DataFrame:
        df = self._table.read(self._parts(kind))
        join_keys = ["file_name", "load"]
        if tombstone_parts := self._parts("withdrawn"):
            return join_lookup(
                df,
                self._table.read(tombstone_parts).select(join_keys),
                join_keys,
                "left_anti",
            )
        return df

    def _parts(self, kind: str) -> list[str]:
        return [part for part in self._table.parts if part.startswith(f"{kind}/")]
