"""Versioned Parquet tables with atomic commits, so that readers never see a partial write.

Spark's overwrite mode clears a directory before rewriting it. Here every write goes to a new
directory instead, and a small numbered manifest, written last, lists the table's directories::

    loan_features/
        _versions/00000001.json
        00000001-3f9c2a71/part-...parquet

If a job fails before committing, the previous version stays current. Nothing is deleted, so readers
of older versions are unaffected; ``Table.unused_folders`` lists what a retention job may delete.
Each table supports one writer at a time.
"""

import json
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from creditloom.operators.dedupe import first_per_key
from creditloom.sources.files import Folder
from creditloom.sources.inputs import MissingTableError
from creditloom.sources.scratch import new_scratch_path

# Compact the patches into one directory once there are this many, to keep reads cheap.
MAX_PATCHES = 32


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot, as recorded in its manifest.

    Attributes:
        number: the version number, starting at 1.
        schema: the table schema, in Spark's JSON format.
        base: the data directory of the last full write.
        patches: the directories of incremental writes since then, oldest first.
        keys: the upsert key columns; empty if the patches are append-only.
        notes: metadata from the writing job, such as row counts or a model's AUC.
    """

    number: int
    schema: dict[str, Any]
    base: str
    patches: Sequence[str] = ()
    keys: Sequence[str] = ()
    notes: dict[str, Any] = field(default_factory=dict)


class Table:
    """A versioned Parquet table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._manifests = Folder(spark, f"{path}/_versions")

    def current(self) -> TableVersion | None:
        """Return the current version, or ``None`` if nothing has been committed."""
        name = self._manifests.last_name("*.json")
        return (
            TableVersion(**json.loads(self._manifests.read_text(name)))
            if name
            else None
        )

    def require(self) -> TableVersion:
        """Return the current version, or raise ``MissingTableError`` if there is none."""
        version = self.current()
        if version is None:
            raise MissingTableError(
                f"no finished table at {self.path}; run the job that writes it"
            )
        return version

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the current one."""
        version = version or self.require()
        base_df = self._scan(version, [version.base])
        if not version.patches:
            return base_df
        if version.keys:
            base_df = base_df.join(
                self._scan(version, version.patches), list(version.keys), "left_anti"
            )
        return self._patched_rows(version).unionByName(base_df)

    def read_or_empty(self, schema: StructType | str) -> DataFrame:
        """Read the current version, or return an empty DataFrame with ``schema`` if none exists."""
        version = self.current()
        return self.read(version) if version else self.spark.createDataFrame([], schema)

    def draft(self, rows: DataFrame) -> TableVersion:
        """Stage ``rows`` as the next version without committing, so it can be validated first."""
        number, folder = self._next_folder()
        rows.write.parquet(f"{self.path}/{folder}")
        return TableVersion(number, rows.schema.jsonValue(), folder)

    def draft_with_rejects(
        self, rows: DataFrame, error_column: str, rejects_table: "Table"
    ) -> tuple[TableVersion, TableVersion]:
        """Stage new versions of this table and ``rejects_table`` in one pass over ``rows``.

        Rows with a non-null ``error_column`` go to ``rejects_table``. Valid rows go to this table,
        without that column.
        """
        number, folder = self._next_folder()
        flagged_df = rows.withColumn("rejected", col(error_column).isNotNull())
        flagged_df.write.partitionBy("rejected").parquet(f"{self.path}/{folder}")
        valid_partition = f"{folder}/rejected=false"
        rejected_partition = f"{folder}/rejected=true"
        for partition in (valid_partition, rejected_partition):
            Folder(self.spark, f"{self.path}/{partition}").create()

        rejects_number, rejects_folder = rejects_table._next_folder()
        Folder(self.spark, rejects_table.path).create()
        Folder(self.spark, self.path).move(
            rejected_partition, f"{rejects_table.path}/{rejects_folder}"
        )
        return (
            TableVersion(
                number, rows.drop(error_column).schema.jsonValue(), valid_partition
            ),
            TableVersion(rejects_number, rows.schema.jsonValue(), rejects_folder),
        )

    def publish(self, draft: TableVersion, **notes: Any) -> TableVersion:
        """Commit a staged version. Fails if another version was committed since staging began."""
        version = replace(draft, notes=notes)
        self._manifests.add_text(
            f"{version.number:08d}.json", json.dumps(asdict(version))
        )
        return version

    def replace(self, rows: DataFrame, **notes: Any) -> TableVersion:
        """Overwrite the table with ``rows``."""
        return self.publish(self.draft(rows), **notes)

    def append(self, rows: DataFrame, **notes: Any) -> TableVersion:
        """Append ``rows`` to a table that has no upsert keys."""
        return self.upsert(rows, (), **notes)

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], **notes: Any
    ) -> TableVersion:
        """Insert ``rows``, replacing any existing rows with the same key.

        Keys must be non-null and unique within ``rows``. Only ``rows`` are written, so the cost
        scales with the size of the change rather than the size of the table.
        """
        return self.publish(self.draft_patch(rows, keys), **notes)

    def draft_patch(self, rows: DataFrame, keys: Sequence[str] = ()) -> TableVersion:
        """Stage an upsert without committing it."""
        current = self.current()
        if current is None:
            return self.draft(rows)
        if current.patches and list(current.keys) != list(keys):
            raise ValueError(
                f"{self.path} is keyed by {list(current.keys)}, not by {list(keys)}"
            )
        if len(current.patches) >= MAX_PATCHES:
            current = self._compact(current)
        number, patch = self._next_folder()
        schema = StructType.fromJson(current.schema).toNullable()
        rows.select(schema.names).to(schema).write.parquet(f"{self.path}/{patch}")
        return replace(
            current, number=number, patches=[*current.patches, patch], keys=keys
        )

    def newest_rows(self, version: TableVersion) -> DataFrame:
        """Read the latest patch of ``version``, or its base if it has no patches."""
        return self._scan(version, [version.base, *version.patches][-1:])

    def unused_folders(self) -> list[str]:
        """List directories of old versions and abandoned drafts unused by the current version."""
        version = self.require()
        referenced_folders = {
            folder.partition("/")[0] for folder in (version.base, *version.patches)
        }
        return [
            f"{self.path}/{name}"
            for name in Folder(self.spark, self.path).names("[0-9]*-*")
            if int(name.partition("-")[0]) <= version.number
            and name not in referenced_folders
        ]

    def _scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(version.schema))
        return reader.parquet(*(f"{self.path}/{name}" for name in folders))

    def _patched_rows(self, version: TableVersion) -> DataFrame:
        """Read all patches, keeping only the latest row per key if the table has keys."""
        patches_df = self._scan(version, version.patches)
        if not version.keys or len(version.patches) == 1:
            return patches_df
        # Directory names start with the version number, so the latest patch sorts last.
        with_path_df = patches_df.withColumn("_file", col("_metadata.file_path"))
        return first_per_key(with_path_df, version.keys, [desc("_file")]).drop("_file")

    def _compact(self, version: TableVersion) -> TableVersion:
        """Compact the patches, rewriting the base only if they are together at least as large."""
        base_size, *patch_sizes = (
            Folder(self.spark, f"{self.path}/{name}").size()
            for name in (version.base, *version.patches)
        )
        if sum(patch_sizes) >= base_size:
            return self.replace(self.read(version), **version.notes)
        merged = self.draft(self._patched_rows(version))
        compacted = replace(version, number=merged.number, patches=[merged.base])
        return self.publish(compacted, **version.notes)

    def _next_folder(self) -> tuple[int, str]:
        current = self.current()
        number = current.number + 1 if current else 1
        return number, f"{number:08d}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """The root directory in which jobs store their tables."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        """Without a ``root``, the tables go to a new folder under ``spark.checkpoint.dir``."""
        self.spark = spark
        self.root = root.rstrip("/") if root else new_scratch_path(spark, "warehouse")

    def path(self, name: str) -> str:
        """Return the path of the table or directory ``name``."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return a handle to the table ``name``, which may not exist yet."""
        return Table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current version of the table ``name``."""
        return self.table(name).read()

    def sql(self, query: str, *table_names: str) -> DataFrame:
        """Run a Spark SQL query, binding each named table to its ``{name}`` placeholder."""
        return self.spark.sql(query, **{name: self.read(name) for name in table_names})
