"""Job output tables with atomic commits, so readers never see a partial write.

Each write puts its data files in a new subdirectory, then adds a small commit log entry that
lists the directories in the new table version::

    cleaned/_journal/00000002.json      the latest commit determines what readers see
    cleaned/00000001-5f0c9a7e/          superseded
    cleaned/00000002-b41d22c3/          current

A job that stops before committing leaves the table unchanged, and a job can safely overwrite a
table it is reading. This module never deletes files; retention of superseded directories is up to
the data owner. Each table supports only one writer at a time.
"""

import json
import uuid
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from lokerlens.errors import MissingInput
from lokerlens.operators.merging import MergeRule
from lokerlens.sources import filesystem, formats

# A delivery name or a monotonically increasing streaming micro-batch ID.
BatchId = str | int

# Subdirectory for a job's fitted model. It has a commit log but is not a table.
MODEL_FOLDER = "model"


class CommitLog:
    """A directory of numbered JSON entries, where the latest defines the current state."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def newest(self) -> dict | None:
        """Return the highest-numbered entry, or None if the log is empty."""
        path = filesystem.find_last_match(self._spark, f"{self._folder}/*.json")
        return json.loads(filesystem.read_text(self._spark, path)) if path else None

    def write(self, version_number: int, entry: dict) -> None:
        """Write an entry atomically, failing if ``version_number`` already exists."""
        filesystem.create_text_atomically(
            self._spark, f"{self._folder}/{version_number:08d}.json", json.dumps(entry)
        )


@dataclass(frozen=True)
class Part:
    """A table data directory, with its batch or period ``name`` and the number of ``rows`` written.

    An appended batch that is partitioned by period has one part per ``period``.
    """

    folder: str
    name: str = ""
    rows: int | None = None
    period: str | None = None


@dataclass(frozen=True)
class Version:
    """Metadata for a table snapshot: its parts, oldest first, and its committed batch IDs.

    If ``merge_rule`` is set, parts with the same name may share keys and are merged on read.
    """

    number: int = 0
    file_format: str = "parquet"
    schema: dict = field(default_factory=dict)
    parts: list[Part] = field(default_factory=list)
    batches: list[BatchId] = field(default_factory=list)
    merge_rule: dict | None = None

    def has_batch(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id`` has already been committed."""
        if isinstance(batch_id, str):
            return batch_id in self.batches
        return any(
            isinstance(committed_id, int) and batch_id <= committed_id
            for committed_id in self.batches
        )

    def next_folder(self) -> str:
        """Generate a unique data directory name for the next version."""
        return f"{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def followed_by(
        self,
        parts: Sequence[Part],
        schema: StructType,
        new_batch_ids: Collection[BatchId] = (),
        file_format: str = "parquet",
        merge_rule: MergeRule | None = None,
    ) -> "Version":
        """Build the next version, collapsing micro-batch IDs to a single high-water mark."""
        batch_ids = [*self.batches, *new_batch_ids]
        batch_names = [batch_id for batch_id in batch_ids if isinstance(batch_id, str)]
        micro_batch_ids = sorted(
            batch_id for batch_id in batch_ids if isinstance(batch_id, int)
        )
        return Version(
            number=self.number + 1,
            file_format=file_format,
            schema=schema.jsonValue(),
            parts=list(parts),
            batches=batch_names + micro_batch_ids[-1:],
            merge_rule=merge_rule and asdict(merge_rule),
        )


class StoredTable:
    """A versioned table at ``root`` that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self.root = root.rstrip("/")
        self._journal = CommitLog(spark, f"{self.root}/_journal")

    def version(self) -> Version:
        """Return the current version, or version 0 if nothing has been committed."""
        entry = self._journal.newest() or {"parts": []}
        return Version(**{**entry, "parts": [Part(**part) for part in entry["parts"]]})

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version().number > 0

    def folders(self) -> list[str]:
        """List the current data directories, for tools that read the files directly."""
        return [f"{self.root}/{part.folder}" for part in self.version().parts]

    def superseded_folders(self) -> list[str]:
        """List directories not referenced by the current version, excluding in-progress writes."""
        version = self.version()
        referenced_dirs = {part.folder.partition("/")[0] for part in version.parts}
        data_dirs = filesystem.list_matching_names(
            self._spark, f"{self.root}/{'[0-9]' * 8}-*"
        )
        unreferenced_dirs = (name for name in data_dirs if name not in referenced_dirs)
        return [
            f"{self.root}/{name}"
            for name in unreferenced_dirs
            if int(name[:8]) <= version.number
        ]

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read a snapshot of the table, isolated from later commits."""
        version = self.version()
        if not version.number:
            raise MissingInput(f"no table has been stored at {self.root}")
        part_counts = Counter(part.name for part in version.parts if version.merge_rule)
        disjoint_parts = [part for part in version.parts if part_counts[part.name] <= 1]
        overlapping_parts = [
            part for part in version.parts if part_counts[part.name] > 1
        ]
        df = self.read_parts(version, disjoint_parts, schema)
        if overlapping_parts:
            merged_df = MergeRule(**version.merge_rule).apply(
                self.read_parts(version, overlapping_parts)
            )
            df = df.unionByName(merged_df.select(*df.columns))
        return df

    def read_parts(
        self, version: Version, parts: Sequence[Part], schema: StructType | None = None
    ) -> DataFrame:
        """Read the given parts of a table version."""
        paths = [f"{self.root}/{part.folder}" for part in parts]
        read_schema = schema or StructType.fromJson(version.schema)
        return formats.read_files(self._spark, paths, version.file_format, read_schema)

    def replace(
        self,
        df: DataFrame,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        batches: Collection[BatchId] = (),
    ) -> DataFrame:
        """Overwrite the table with ``df``, mark ``batches`` as committed, and read it back."""
        current_version = self.version()
        part = Part(current_version.next_folder())
        formats.write_files(df, f"{self.root}/{part.folder}", file_format, partition_by)
        new_version = current_version.followed_by(
            [part], df.schema, batches, file_format
        )
        self.commit(new_version)
        return self.read_parts(new_version, [part])

    def append(
        self, df: DataFrame, batch_id: BatchId, period: Column | None = None
    ) -> bool:
        """Append ``df`` idempotently, returning False if ``batch_id`` is already committed.

        If given, the calendar ``period`` partitions the output so readers can prune partitions.
        """
        current_version = self.version()
        if current_version.has_batch(batch_id):
            return False
        folder = current_version.next_folder()
        if period is None:
            formats.write_files(df, f"{self.root}/{folder}", "parquet")
            new_parts = [Part(folder, str(batch_id))]
        else:
            with_period_df = df.withColumn("part", period)
            formats.write_files(
                with_period_df, f"{self.root}/{folder}", "parquet", ["part"]
            )
            new_parts = [
                Part(
                    f"{folder}/{name}", str(batch_id), period=name.removeprefix("part=")
                )
                for name in filesystem.list_matching_names(
                    self._spark, f"{self.root}/{folder}/part=*"
                )
            ]
        self.commit(
            current_version.followed_by(
                [*current_version.parts, *new_parts], df.schema, [batch_id]
            )
        )
        return True

    def commit(self, version: Version) -> None:
        """Commit ``version`` as current. All of its data files must already be written."""
        self._journal.write(version.number, asdict(version))


def list_current_data_dirs(spark: SparkSession, output: str) -> dict[str, list[str]]:
    """Map each stored table up to two levels below ``output`` to its current data directories."""
    dirs_by_table, paths = {}, [output.rstrip("/")]
    for _ in range(3):
        tables = {path: StoredTable(spark, path) for path in paths}
        dirs_by_table |= {
            path: table.folders() for path, table in tables.items() if table.exists()
        }
        paths = [
            f"{path}/{name}"
            for path in paths
            if path not in dirs_by_table
            for name in filesystem.list_matching_names(spark, f"{path}/[a-z]*")
            if "." not in name and name != MODEL_FOLDER
        ]
    return dirs_by_table


def overwrite_table(
    df: DataFrame,
    root: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the stored table at ``root`` with ``df`` and return the new snapshot."""
    return StoredTable(df.sparkSession, root).replace(df, file_format, partition_by)
