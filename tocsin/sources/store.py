"""A directory of named Parquet tables with atomic multi-table commits.

Spark writes every change to a new directory, and a small versioned JSON manifest then lists the
directories that make up each table. Until the manifest exists readers see the previous version, so
a job can fail at any point without corrupting the store. Nothing is overwritten or deleted::

    <store>/tables/<name>/<random>/part-*.parquet
    <store>/versions/<number>.json
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from copy import copy
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tocsin.operators.dedup import last_per_key
from tocsin.session import run_concurrently, create_local_df
from tocsin.sources.files import SharedPath

# This many folders of one generation are compacted into one folder of the next, so that a streaming
# table has few folders and each row is rewritten only a logarithmic number of times.
FOLDERS_PER_GENERATION = 16

# Number of components in a data file's path, relative to the store root.
_FILE_DEPTH = 4


class TableNotFoundError(LookupError):
    """Raised when the requested table does not exist in the store."""


class ConcurrentModificationError(RuntimeError):
    """Raised when another job modified a table between this job's read and its commit."""


class Store:
    """A consistent snapshot of the tables under ``path`` at ``version`` (default: latest)."""

    def __init__(self, spark: SparkSession, path: str, version: int | None = None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.version = self._latest_version() if version is None else version
        manifest = (
            json.loads(self._version_file(self.version).read_text())
            if self.version
            else {}
        )
        self._tables: dict[str, dict] = manifest.get("tables", {})
        self.notes: dict = manifest.get("notes", {})
        self._pending_notes: dict = {}

    @property
    def names(self) -> list[str]:
        """The sorted names of the stored tables."""
        return sorted(self._tables)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def latest(self) -> "Store":
        """Return the latest snapshot, including any commits made since this one was opened."""
        return Store(self.spark, self.path)

    def noting(self, notes: Mapping[str, object]) -> "Store":
        """Return a copy of this snapshot whose commits also publish ``notes`` as metadata."""
        snapshot = copy(self)
        snapshot._pending_notes = dict(notes)
        return snapshot

    def unused_files(self) -> DataFrame:
        """Return the ``path`` and ``length`` of data files not referenced by this version.

        The store never deletes files itself. They are safe to delete once no job is writing or
        is reading another version.
        """
        referenced = [
            (folder["path"],)
            for table in self._tables.values()
            for folder in table["folders"]
        ]
        referenced = create_local_df(self.spark, referenced, "used string")
        reader = self.spark.read.options(recursiveFileLookup=True)
        files = reader.load(f"{self.path}/tables", "binaryFile").select(
            "path", "length"
        )
        relative_path = F.substring_index("path", "/", -_FILE_DEPTH)
        for join_key in (
            relative_path,
            F.substring_index(relative_path, "/", _FILE_DEPTH - 1),
        ):
            files = files.join(referenced, join_key == F.col("used"), "left_anti")
        return files

    def table(self, name: str) -> DataFrame:
        """Read a table. The DataFrame is pinned to this version and unaffected by later commits."""
        if name not in self:
            raise TableNotFoundError(f"no table {name!r} in {self.path}")
        return self._read(self._tables[name])

    def sql(self, statement: str) -> DataFrame:
        """Register every table as a temporary view of the same name, then run a SQL statement."""
        for name in self.names:
            self.table(name).createOrReplaceTempView(name)
        return self.spark.sql(statement)

    def commit(
        self,
        *,
        replace: Mapping[str, DataFrame] | None = None,
        append: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, tuple[DataFrame, Sequence[str]]] | None = None,
        patch: Mapping[str, tuple[DataFrame, DataFrame]] | None = None,
        drop: Iterable[str] = (),
        notes: Mapping[str, object] | None = None,
    ) -> "Store":
        """Write the changes, publish them atomically as a new version and return its snapshot.

        ``upsert`` maps a table to rows and their key columns; each row replaces the existing row
        with the same key. ``patch`` maps a table to keys to delete and rows to insert; only files
        containing a deleted key are rewritten. ``notes`` is JSON metadata published in the same
        commit.
        """
        writes = {
            name: partial(self._write, name, rows)
            for name, rows in (replace or {}).items()
        }
        for name, rows in (append or {}).items():
            writes[name] = partial(self._extend, name, rows, [])
        for name, (rows, key) in (upsert or {}).items():
            writes[name] = partial(self._extend, name, rows, list(key))
        for name, (delete_keys, rows) in (patch or {}).items():
            writes[name] = partial(self._patch, name, delete_keys, rows)
        notes = {**self._pending_notes, **(notes or {})}
        written = dict(zip(writes, run_concurrently(self.spark, writes.values())))

        modified = {*written, *drop}
        while True:
            latest = self.latest()
            for name in modified:
                if latest._tables.get(name) != self._tables.get(name):
                    raise ConcurrentModificationError(
                        f"another job changed table {name!r} in {self.path}"
                    )
            unmodified = {
                name: table
                for name, table in latest._tables.items()
                if name not in modified
            }
            manifest = {"tables": unmodified | written, "notes": latest.notes | notes}
            # If another job commits this version number first, retry on top of its version.
            if self._version_file(latest.version + 1).publish_text(
                json.dumps(manifest, indent=1)
            ):
                return Store(self.spark, self.path, latest.version + 1)

    def _version_file(self, version: int) -> SharedPath:
        return SharedPath(self.spark, f"{self.path}/versions/{version:010d}.json")

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Contiguous versions need no listing."""
        version, step = 0, 1
        while step:
            if self._version_file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _read(self, table: dict) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        paths = [f"{self.path}/{folder['path']}" for folder in table["folders"]]
        if not table["key"] or len(paths) == 1:
            return reader.parquet(*paths)
        layers = [
            reader.parquet(p).withColumn("_layer", F.lit(i))
            for i, p in enumerate(paths)
        ]
        return last_per_key(
            reduce(DataFrame.union, layers), table["key"], "_layer"
        ).drop("_layer")

    def _write(self, name: str, rows: DataFrame, generation: int = 0) -> dict:
        path = f"tables/{name}/{uuid4().hex}"
        rows.write.parquet(f"{self.path}/{path}")
        return {
            "schema": rows.schema.toNullable().jsonValue(),
            "key": [],
            "folders": [{"path": path, "generation": generation}],
        }

    def _patch(self, name: str, delete_keys: DataFrame, rows: DataFrame) -> dict:
        existing = self.table(name)
        table = self._tables[name]
        if table["key"]:
            raise ValueError(f"table {name!r} takes only upserts by {table['key']}")
        file_path = F.substring_index("_metadata.file_path", "/", -2).alias("_file")
        flagged = existing.select(*delete_keys.columns, file_path).join(
            delete_keys.withColumn("_is_hit", F.lit(True)), delete_keys.columns, "left"
        )
        matched_files, unmatched_files = [], []
        for path, has_match in sorted(
            flagged.groupBy("_file").agg(F.bool_or("_is_hit")).collect()
        ):
            entry = {"path": f"tables/{name}/{path}", "generation": None}
            (matched_files if has_match else unmatched_files).append(entry)
        if matched_files:
            retained = self._read(table | {"folders": matched_files}).join(
                delete_keys, delete_keys.columns, "left_anti"
            )
            rows = retained.unionByName(rows)
        written = self._write(name, rows.select(existing.columns))
        return written | {"folders": unmatched_files + written["folders"]}

    def _extend(self, name: str, rows: DataFrame, key: list[str]) -> dict:
        if name not in self:
            return self._write(name, rows) | {"key": key}
        if self._tables[name]["key"] not in ([], key):
            raise ValueError(
                f"table {name!r} takes only upserts by {self._tables[name]['key']}"
            )
        table = self._tables[name] | {"key": key}
        expected_dtypes = {
            f.name: f.dataType.simpleString()
            for f in StructType.fromJson(table["schema"])
        }
        if dict(rows.dtypes) != expected_dtypes:
            raise ValueError(
                f"table {name!r} has columns {expected_dtypes}, not {dict(rows.dtypes)}"
            )
        folders = table["folders"] + self._write(name, rows)["folders"]
        while True:
            generation = folders[-1]["generation"]
            candidates = [
                folder for folder in folders if folder["generation"] == generation
            ]
            if len(candidates) < FOLDERS_PER_GENERATION:
                return table | {"folders": folders}
            rebalanced = self._read(table | {"folders": candidates}).hint("rebalance")
            compacted = self._write(name, rebalanced, generation + 1)
            folders = folders[: -len(candidates)] + compacted["folders"]
