"""Job summaries: metrics and tables produced alongside a job's main output."""

import json
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from scansift.operators.kmeans import Clustering
from scansift.sources.files import HadoopFileSystem
from scansift.sources.outputs import output_folder, save_model


@dataclass(frozen=True)
class Summary:
    """A job's counts and tables. The string representation lists the counts."""

    def __str__(self) -> str:
        return "\n".join(
            f"{_format_label(name)}: {count}" for name, count in self._all(int).items()
        )

    def write(self, spark: SparkSession, path: str, replace: bool = False) -> None:
        """Write the counts to ``counts.json`` and each full table to a JSON Lines directory."""
        with output_folder(spark, path, replace) as folder:
            self._write_into(spark, folder)

    def preview(self, path: str, max_rows: int = 20) -> str:
        """Format the counts and the first ``max_rows`` rows of each table written to ``path``."""
        sections = [str(self)]
        for name, table in self._all(DataFrame).items():
            head = (
                table.limit(max_rows).toPandas().to_string(index=False, max_colwidth=40)
            )
            sections.append(
                f"{_format_label(name)}: all rows are in {path}/{name}\n{head}"
            )
        return "\n\n".join(sections)

    def _write_into(self, spark: SparkSession, folder: str) -> None:
        HadoopFileSystem(spark).create_text(
            f"{folder}/counts.json", json.dumps(self._all(int))
        )
        for name, table in self._all(DataFrame).items():
            table.write.json(f"{folder}/{name}", ignoreNullFields=False)

    def _all(self, field_type: type) -> dict:
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        return {
            name: value
            for name, value in values.items()
            if isinstance(value, field_type)
        }


@dataclass(frozen=True)
class FitSummary(Summary):
    """Summary of a training job. Fitted models are saved with it under ``models/<name>``."""

    clusterings: dict[str, Clustering]

    def _write_into(self, spark: SparkSession, folder: str) -> None:
        super()._write_into(spark, folder)
        for name, clustering in self.clusterings.items():
            save_model(spark, clustering.model, f"{folder}/models/{name}")


def _format_label(name: str) -> str:
    return name.replace("_", " ")
