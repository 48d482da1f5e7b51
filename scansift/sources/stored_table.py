"""Parquet tables with atomic commits, so that jobs can resume after a failure.

Overwriting a Parquet directory in place corrupts it if the job fails midway. Instead, every write
goes to a new directory, and a small commit file then lists the directories that make up the table.
Readers see either the old or the new snapshot. Concurrent writers are not supported. Data is never
deleted; :meth:`StoredTable.unused_folders` lists the directories a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scansift.frames import create_local_df
from scansift.operators.joins import Lookup
from scansift.sources.files import HadoopFileSystem

PART_COLUMN = "part"


class StoredTable:
    """A versioned table of named ``parts`` (e.g. days) and the writer's ``progress`` metadata."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._files = HadoopFileSystem(spark)
        state = self._last_commit()
        self.version: int = state.get("version", 0)
        self.parts: dict[str, str] = state.get("parts", {})
        self.progress: dict[str, Any] = state.get("progress", {})

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given parts."""
        names = (
            self.parts
            if parts is None
            else (name for name in parts if name in self.parts)
        )
        folders = [self._location(self.parts[name]) for name in names]
        if not folders:
            return create_local_df(self.spark, [], self.schema.toDDL())
        return self.spark.read.schema(self.schema).parquet(*folders)

    def stage(self, rows: DataFrame) -> str:
        """Write rows to a staging directory that readers cannot see until it is committed."""
        folder = uuid.uuid4().hex
        rows.to(self.schema.toNullable()).write.parquet(self._location(folder))
        return folder

    def stage_by(self, rows: DataFrame, column: str) -> dict[str, str]:
        """Stage rows in a single write, partitioned by a column of dates or path-safe strings."""
        folder = uuid.uuid4().hex
        target = self._location(folder)
        schema = StructType(list(self.schema.toNullable())).add(PART_COLUMN, "string")
        output_df = rows.withColumn(PART_COLUMN, F.col(column).cast("string")).to(
            schema
        )
        output_df.write.partitionBy(PART_COLUMN).parquet(target)
        prefix = f"{PART_COLUMN}="
        partition_dirs = (
            name for name in self._files.names(target) if name.startswith(prefix)
        )
        return {
            name.removeprefix(prefix): f"{folder}/{name}" for name in partition_dirs
        }

    def commit(self, changes: Mapping[str, str | None], **progress: Any) -> None:
        """Atomically map parts to staged directories and record progress; ``None`` drops a part."""
        parts = {
            name: folder for name, folder in {**self.parts, **changes}.items() if folder
        }
        version = self.version + 1
        progress = self.progress | progress
        state = json.dumps(
            {"version": version, "parts": parts, "progress": progress}, indent=1
        )
        self._files.create_text(f"{self.path}/commits/{version:012d}.json", state)
        self.version, self.parts, self.progress = version, parts, progress

    def replace(self, rows: DataFrame, **progress: Any) -> None:
        """Overwrite the whole table with the given rows."""
        self.commit(dict.fromkeys(self.parts) | {"all": self.stage(rows)}, **progress)

    def replace_days(
        self, rows: DataFrame, days: Iterable[str], **progress: Any
    ) -> None:
        """Overwrite the given day partitions. Days with no input rows are cleared."""
        self.commit(dict.fromkeys(days) | self.stage_by(rows, "day"), **progress)

    def unused_folders(self) -> list[str]:
        """List the data directories that were superseded or never committed."""
        referenced = {folder.split("/")[0] for folder in self.parts.values()}
        folders = self._files.names(f"{self.path}/data")
        return [
            self._location(folder) for folder in folders if folder not in referenced
        ]

    def _location(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _last_commit(self) -> dict[str, Any]:
        folder = f"{self.path}/commits"
        commits = [name for name in self._files.names(folder) if name.endswith(".json")]
        return (
            json.loads(self._files.read_text(f"{folder}/{commits[-1]}"))
            if commits
            else {}
        )


class MergeOnReadTable(StoredTable):
    """A keyed table whose upsert cost is proportional to the number of changed rows.

    Each upsert appends a new part, and reads apply ``merge`` to produce one row per key. ``merge``
    must accept its own output and be order-independent. If it only combines rows that share a
    ``key`` column value, reads can skip merging the unchanged keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        max_parts: int = 8,
        key: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema)
        self._merge = merge
        self._max_parts = max_parts
        self._key = key

    def current(self) -> DataFrame:
        """Return the merged snapshot, with one row per key."""
        if len(self.parts) <= 1:
            return self.read()
        if self._key:
            *delta_parts, base_part = self._sizes()
            base = self.read([base_part])
            delta = self.read(delta_parts)
            join_keys = [self._key]
            changed = Lookup.of(delta.select(join_keys).distinct())
            # If the changed keys are too large to broadcast, the anti join costs as much as a merge.
            if changed.is_small:
                merged = self._merge(
                    changed.join(base, join_keys, "left_semi").unionByName(delta)
                )
                return merged.unionByName(changed.join(base, join_keys, "left_anti"))
        return self._merge(self.read())

    def upsert(self, rows: DataFrame, **progress: Any) -> None:
        """Upsert rows, which must already be unique by key."""
        self.commit({f"upsert-{self.version}": self.stage(rows)}, **progress)
        self.fold_if_due()

    def fold_if_due(self) -> None:
        """Compact the small parts into one when the part count exceeds ``max_parts``.

        The largest part is excluded while it is bigger than the remaining parts combined, which
        avoids rewriting most of the table for a few new rows.
        """
        if len(self.parts) <= self._max_parts:
            return
        sizes = self._sizes()
        to_compact = list(sizes)
        while to_compact and sizes[to_compact[-1]] > sum(
            sizes[name] for name in to_compact[:-1]
        ):
            to_compact.pop()
        if to_compact:
            folder = self.stage(self._merge(self.read(to_compact)))
            self.commit(dict.fromkeys(to_compact) | {f"fold-{self.version}": folder})

    def _sizes(self) -> dict[str, int]:
        """Return the size of each part in bytes, in ascending order."""
        sizes = {
            name: self._files.size(self._location(path))
            for name, path in self.parts.items()
        }
        return {name: sizes[name] for name in sorted(sizes, key=sizes.get)}
