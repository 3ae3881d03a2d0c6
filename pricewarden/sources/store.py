"""Versioned Parquet table store that the jobs write to.

Writes are immutable. Each write goes to a new folder ``<table>/<number>-<mode>[-<label>]`` and is
committed only once its ``_SUCCESS`` marker exists. Writes are therefore atomic, a partially written
folder is never read, and a job may read the table that it is rewriting. Each table supports only
one writer at a time.

Changes are written as deltas. Compaction merges them into monthly or daily partitions, as declared
in ``PARTITION_LAYOUTS``, and rewrites only the affected partitions. In a bucketed folder's name,
the mode is followed by the bucket count, as in ``00000007-append.64``.
"""

import logging
from collections import defaultdict
from collections.abc import Callable
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit
from pyspark.sql.types import StructField, StructType

from pricewarden.operators.defaults import coalesce_with_defaults
from pricewarden.operators.key_sets import bitmap_join_condition, build_key_bitmaps
from pricewarden.operators.keyed import last_per_key
from pricewarden.operators.sizing import broadcast_if_small
from pricewarden.sources.buckets import read_buckets, write_buckets
from pricewarden.sources.constraints import (
    TABLE_CONSTRAINTS,
    ConstraintViolation,
    PendingWrite,
)
from pricewarden.sources.files import FileSystem
from pricewarden.sources.schemas import (
    BUCKET_SORT_COLUMNS,
    INPUT_SCHEMAS,
    INT,
    PARTITION_LAYOUTS,
    LONG,
    TABLE_SPECS,
    conform_to_schema,
)
from pricewarden.sources.scratch import new_scratch_path, materialize
from pricewarden.sources.tables import Folder, Source, read_table

log = logging.getLogger(__name__)

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
DROP = "drop"
# Partitioned write modes: replace the contents, repartition all rows, rewrite changed partitions.
ORGANIZE, REARRANGE, COMPACT = BY_PERIOD = "organize", "rearrange", "compact"
REWRITE = "rewrite"
# Modes that write a full snapshot, and modes that change only the physical layout.
_FULL_SNAPSHOT_KINDS = REPLACE, ORGANIZE, REARRANGE, REWRITE
_ROW_PRESERVING_KINDS = REARRANGE, COMPACT, REWRITE
STREAM_PROGRESS = "stream_progress"
_STRICT_MODE = "strictness"
SUCCESS_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
_SUCCESS_MARKER = "/_SUCCESS"
_PERIOD_COLUMN = "period"
_WRITE_NUMBER_COLUMN = "write_number"
# Up to this many bytes of updates, Spark broadcasts their keys automatically.
SMALL_UPDATES = 1 << 20

# Inclusive start and end of a time range, as dates or ISO strings.
TimeRange = tuple[date | str, date | str]

# Post-commit callbacks by store location, shared by all Store instances in this process.
_WRITE_LISTENERS: dict[str, list[Callable[[str], None]]] = defaultdict(list)


class Write(NamedTuple):
    number: int
    mode: str
    buckets: int
    label: str
    table: str
    folder: str

    @classmethod
    def of(cls, folder: str) -> "Write":
        """Parse write metadata from a folder path."""
        _, table, name = folder.rsplit("/", 2)
        number, _, suffix = name.partition("-")
        mode_spec, _, label = suffix.partition("-")
        mode, _, num_buckets = mode_spec.partition(".")
        return cls(int(number), mode, int(num_buckets or 0), label, table, folder)


class Store:
    """Writable tables under ``root``, layered over read-only ``inputs``.

    Input tables are copy-on-write: each is read from ``inputs`` until a job first changes it.
    A table is compacted once ``compact_after`` writes have accumulated.
    """

    def __init__(
        self, spark: SparkSession, root: Folder, inputs: Source, compact_after: int = 64
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.inputs = inputs
        self.compact_after = compact_after
        self._files = FileSystem(spark, self.root)
        self._own_folders: set[str] = set()
        self._masks: dict[str, tuple[list[Write], DataFrame | None]] = {}
        self._location = self._files.qualified(self.root)

    @classmethod
    def scratch(cls, spark: SparkSession, inputs: Source) -> "Store":
        """Create an empty store in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "store"), inputs)

    @classmethod
    def of(cls, spark: SparkSession, source: Source) -> "Store":
        """Return ``source`` if it is a store, otherwise a scratch store layered over it."""
        return source if isinstance(source, Store) else cls.scratch(spark, source)

    def __getitem__(self, name: str) -> DataFrame:
        """Read the table's current snapshot; later writes do not affect the returned DataFrame."""
        if writes := self._current(name):
            return self._read(name, list(self._periods_of(*writes).values()), writes)
        if name not in INPUT_SCHEMAS:
            raise KeyError(f"no table {name} in {self.root}")
        input_df = read_table(self.spark, self.inputs, name)
        return (
            conform_to_schema(input_df, TABLE_SPECS[name].schema)
            if name in TABLE_SPECS
            else input_df
        )

    def between(self, name: str, *spans: TimeRange) -> DataFrame:
        """Read the rows within any of the given time ranges, pruning all other partitions."""
        time_column, prefix_length, _ = PARTITION_LAYOUTS[name]
        time_type, spans = TABLE_SPECS[name].schema[time_column].dataType, [
            tuple(map(str, s)) for s in spans
        ]
        range_filters = (
            col(time_column).between(*(lit(bound).cast(time_type) for bound in span))
            for span in spans
        )
        predicate = reduce(or_, range_filters, lit(False))
        if not (writes := self._current(name)):
            return self[name].where(predicate)
        folders = [
            folder
            for period, folder in self._periods_of(*writes).items()
            if any(
                start[:prefix_length] <= period <= end[:prefix_length]
                for start, end in spans
            )
        ]
        return self._read(name, folders, writes, predicate)

    def gathered(
        self, name: str, repartition_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a stored table, repartitioned by ``repartition_fn`` on a subset of its key.

        Rows are deduplicated afterwards, within those partitions, so a heavily updated table is
        shuffled only once. ``repartition_fn`` may also filter, but only on key columns.
        """
        writes = self._current(name)
        upserts = [
            write for write in _get_unpartitioned_writes(writes) if write.mode == UPSERT
        ]
        base_folders = [
            write.folder
            for write in _get_unpartitioned_writes(writes)
            if write.mode != UPSERT
        ]
        df = self._scan(name, [*self._periods_of(*writes).values(), *base_folders])
        df = repartition_fn(self._numbered(name, df, upserts))
        return last_per_key(df, TABLE_SPECS[name].key, [_WRITE_NUMBER_COLUMN]).drop(
            _WRITE_NUMBER_COLUMN
        )

    def version(self, name: str) -> int:
        """Return the table version, which increases with each write, or 0 if it is not stored."""
        return max((write.number for write in self._history(name)), default=0)

    def changes(self, name: str, since: int) -> DataFrame | None:
        """Return the latest state of rows inserted or updated after version ``since``.

        Only the later writes are read. Returns None if any row may have changed: the table was
        replaced or dropped, or a required folder was deleted. Compaction is not a change.
        """
        versions = [
            write.number for write in self._writes(name) if write.number > since
        ]
        if not since or versions != list(range(since + 1, since + 1 + len(versions))):
            return None
        new_writes = [
            write
            for write in self._writes(name, _SUCCESS_MARKER)
            if write.number > since
        ]
        new_writes = [
            write for write in new_writes if write.mode not in _ROW_PRESERVING_KINDS
        ]
        is_incremental = all(write.mode in (APPEND, UPSERT) for write in new_writes)
        return self._combine(name, [], new_writes) if is_incremental else None

    def watch(self, listener: Callable[[str], None]) -> Callable[[], None]:
        """Call ``listener`` with each table name this process writes; return an unsubscribe hook."""
        _WRITE_LISTENERS[self._location].append(listener)
        return lambda: _WRITE_LISTENERS[self._location].remove(listener)

    @property
    def is_strict(self) -> bool:
        return self.exists(_STRICT_MODE)

    def set_strict(self, strict: bool = True) -> None:
        """Set whether later writes to funds, prices and findings enforce ``TABLE_CONSTRAINTS``.

        The setting is persisted, so it applies to every job and survives a reset. A strict write
        fills in column defaults; on a violation it raises ``ConstraintViolation`` and commits nothing.
        """
        if strict != self.is_strict:
            self._publish_empty(_STRICT_MODE, REPLACE if strict else DROP)

    def offer(self, name: str, rows: DataFrame, mode: str = APPEND) -> PendingWrite:
        """Build a ``PendingWrite`` to validate rows against stored tables or select the valid ones."""
        available_tables = {
            *TABLE_CONSTRAINTS[name].references.values(),
            *filter(self.exists, TABLE_CONSTRAINTS),
        }
        tables = {
            table: self[table] if table in available_tables else self._scan(table, [])
            for table in TABLE_CONSTRAINTS
        }
        unchanged_df = tables[name].join(rows, TABLE_SPECS[name].key, "left_anti")
        return PendingWrite(
            tables, name, rows, {APPEND: tables[name], UPSERT: unchanged_df}.get(mode)
        )

    def periods(self, name: str) -> dict[str, str]:
        """Map each existing partition to its folder; uncompacted writes are stored separately."""
        return self._periods_of(*self._current(name))

    def progress_folder(self, job: str) -> str:
        """Return a stream's checkpoint location, which changes after each ``forget_progress``."""
        reset_count = len(self._writes(STREAM_PROGRESS, _SUCCESS_MARKER))
        return f"{self.root}/{STREAM_PROGRESS}/{job}" + (
            f".{reset_count}" if reset_count else ""
        )

    def forget_progress(self) -> None:
        """Reset all checkpoints so that every stream reprocesses its input from the beginning."""
        self._publish_empty(STREAM_PROGRESS, DROP)

    def exists(self, name: str) -> bool:
        """Return whether the table exists in the store itself, ignoring ``inputs``."""
        return bool(self._current(name))

    def labels(self, name: str) -> set[str]:
        """Return the labels of all writes to the table, which jobs use to track completed work."""
        return {write.label for write in self._history(name) if write.label}

    def next_id(self, name: str) -> int:
        """Return the maximum stored key plus one."""
        (key,) = TABLE_SPECS[name].key
        if writes := self._current(name):
            # Updates preserve the key, so there is no need to deduplicate first.
            delta_folders = [
                write.folder for write in _get_unpartitioned_writes(writes)
            ]
            df = self._scan(name, [*self._periods_of(*writes).values(), *delta_folders])
        else:
            df = self[name]
        return (df.agg(F.max(key)).first()[0] or 0) + 1

    def create(self, name: str) -> None:
        """Create a declared table with no rows if it does not exist."""
        if not self.exists(name):
            self._publish_empty(name, REPLACE)

    def replace(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the table. Like all writes, return the written rows read back from storage."""
        mode = ORGANIZE if name in PARTITION_LAYOUTS and self.periods(name) else REPLACE
        return self._write(name, mode, rows, label)

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new."""
        self._prepare_change(name)
        return self._write(name, APPEND, rows)

    def append_new(self, name: str, rows: DataFrame) -> DataFrame:
        """Append only the rows whose key is not already in the table."""
        if name in INPUT_SCHEMAS or self.exists(name):
            rows = rows.join(self[name], TABLE_SPECS[name].key, "left_anti")
        return self.append(name, rows)

    def upsert(self, name: str, rows: DataFrame, label: str = "") -> DataFrame:
        """Upsert rows by key, writing only the delta."""
        self._prepare_change(name)
        return self._write(name, UPSERT if self.exists(name) else APPEND, rows, label)

    def update(self, name: str, updates_df: DataFrame, label: str = "") -> DataFrame:
        """Update the columns in ``updates_df`` on the stored rows with matching keys."""
        key, schema = TABLE_SPECS[name]
        target_df = self[name].drop(*(set(updates_df.columns) - set(key)))
        if [schema[column].dataType for column in key] == [LONG]:
            # Filter to the matching keys first to keep all other rows out of the join's shuffle.
            updates_df = materialize(updates_df)
            bitmaps_df = broadcast_if_small(
                build_key_bitmaps(conform_to_schema(updates_df, schema), *key)
            )
            target_df = target_df.join(
                bitmaps_df, bitmap_join_condition(*key), "left_semi"
            )
        return self.upsert(name, target_df.join(updates_df, key), label)

    def compact(self, name: str) -> None:
        """Merge accumulated writes into their partitions; other partitions keep their files.

        A table without a partition layout is rewritten as a single folder.
        """
        deltas = _get_unpartitioned_writes(self._current(name))
        partitions = self.periods(name)
        if name not in PARTITION_LAYOUTS:
            self._write(name, REWRITE, self[name])
        elif not partitions:
            self._write(name, REARRANGE, self[name])
        elif deltas:
            # Filtering to existing partitions bounds the number of rows collected to the driver.
            affected_partitions = self._scan(
                name, [write.folder for write in deltas]
            ).select(_period_partition_expr(name))
            affected_partitions = (
                affected_partitions.distinct()
                .where(col(_PERIOD_COLUMN).isin(*partitions))
                .collect()
            )
            folders = [partitions[row[_PERIOD_COLUMN]] for row in affected_partitions]
            self._write(name, COMPACT, self._combine(name, folders, deltas))

    def cluster(self, name: str, num_buckets: int) -> None:
        """Bucket the table by fund into ``num_buckets`` buckets, or disable bucketing if it is 0.

        Later writes preserve the bucketing, so per-fund operations need not shuffle the table.
        """
        if num_buckets != _get_bucket_count(self._current(name)):
            self._write(
                name,
                REARRANGE if self.periods(name) else REWRITE,
                self[name],
                "",
                num_buckets,
            )

    def mark(self, name: str, label: str) -> None:
        """Record a label without writing any rows."""
        self._publish_empty(name, APPEND, label)

    def drop(self, name: str) -> None:
        """Drop the table and delete the folders that this instance wrote for it."""
        if self.exists(name):
            self._publish_empty(name, DROP)
        self._remove_own_unused(name)

    def unused_folders(self, name: str) -> list[str]:
        """List the superseded, dropped and uncommitted folders, which no job will read again.

        Folders from earlier runs are left for the store's owner to delete while no job is writing.
        """
        active_folders = set(self.periods(name).values())
        drop_writes = (
            write for write in self._writes(name, _SUCCESS_MARKER) if write.mode == DROP
        )
        labelled_writes = (write for write in self._history(name) if write.label)
        current_writes = self._current(name)
        # The first write supersedes all earlier writes, and the last compaction all earlier deltas.
        retained_writes = {
            *current_writes[:1],
            *current_writes[-len(_get_unpartitioned_writes(current_writes)) - 1 :],
            *labelled_writes,
            *drop_writes,
        }
        unused = []
        for write in self._writes(name):
            partition_folders = set(self._periods_of(write).values())
            is_retained = write in retained_writes or partition_folders & active_folders
            unused += (
                sorted(partition_folders - active_folders)
                if is_retained
                else [write.folder]
            )
        return unused

    def write_files(self, rows: DataFrame, folder: str) -> None:
        """Write the rows to a new folder, creating the success marker last.

        In strict mode, the written files are validated before the marker is created.
        """
        write = Write.of(folder)
        should_validate = (
            write.table in TABLE_CONSTRAINTS
            and write.mode not in _ROW_PRESERVING_KINDS
            and self.is_strict
        )
        if should_validate:
            rows = rows.withColumns(coalesce_with_defaults(write.table))
        writer = _repartition_for_write(rows, write).write.option(
            SUCCESS_OPTION, not should_validate
        )
        writer = writer.option("compression", "zstd")
        if write.mode in BY_PERIOD:
            writer = writer.partitionBy(_PERIOD_COLUMN)
        if write.buckets:
            sort_columns = BUCKET_SORT_COLUMNS[write.table]
            write_buckets(
                self.spark,
                writer,
                self._files.qualified(folder),
                sort_columns,
                write.buckets,
            )
        else:
            writer.parquet(folder, mode="errorifexists")
        if should_validate:
            try:
                self.offer(
                    write.table, self._scan(write.table, [folder]), write.mode
                ).check()
            except ConstraintViolation:
                self._files.remove(folder)
                raise
            self._files.touch(folder + _SUCCESS_MARKER)

    def _writes(self, name: str, marker: str = "") -> list[Write]:
        paths = self._files.glob(f"{self.root}/{name}/[0-9]*-*{marker}")
        folders = (path.removesuffix(marker).rsplit("/", 1)[1] for path in paths)
        return sorted(Write.of(f"{self.root}/{name}/{folder}") for folder in folders)

    def _history(self, name: str) -> list[Write]:
        """Return the committed writes since the table was last dropped."""
        writes = self._writes(name, _SUCCESS_MARKER)
        last_drop_version = max(
            (write.number for write in writes if write.mode == DROP), default=0
        )
        return [write for write in writes if write.number > last_drop_version]

    def _current(self, name: str) -> list[Write]:
        """Return the table's active writes: the latest full snapshot and all writes after it."""
        writes = self._history(name)
        snapshot_versions = (
            write.number for write in writes if write.mode in _FULL_SNAPSHOT_KINDS
        )
        last_snapshot_version = max(snapshot_versions, default=0)
        return [write for write in writes if write.number >= last_snapshot_version]

    def _periods_of(self, *writes: Write) -> dict[str, str]:
        """Map each partition to its folder in the last of the writes that contains it."""
        return {
            path.rsplit("=", 1)[1]: f"{write.folder}/{path.rsplit('/', 1)[1]}"
            for write in writes
            if write.mode in BY_PERIOD
            for path in self._files.glob(f"{write.folder}/{_PERIOD_COLUMN}=*")
        }

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(TABLE_SPECS[name].schema)
            if name in TABLE_SPECS
            else self.spark.read
        )
        return reader.parquet(*folders)

    def _numbered(self, name: str, rows: DataFrame, upserts: list[Write]) -> DataFrame:
        """Union ``rows`` with the upserts, tagging each with its write number (0 for ``rows``)."""
        dfs_by_version = {0: rows} | {
            write.number: self._scan(name, [write.folder]) for write in upserts
        }
        versioned_dfs = (
            df.withColumn(_WRITE_NUMBER_COLUMN, lit(version))
            for version, df in dfs_by_version.items()
        )
        return reduce(DataFrame.union, versioned_dfs)

    def _read(
        self,
        name: str,
        partition_folders: list[str],
        writes: list[Write],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Read the given partitions plus later writes, merging upserts per bucket if bucketed."""
        deltas = _get_unpartitioned_writes(writes)
        num_buckets = _get_bucket_count(writes)
        folders = partition_folders + [write.folder for write in deltas]
        if not num_buckets or not folders:
            return self._combine(name, partition_folders, deltas, predicate)
        schema = StructType(
            [*TABLE_SPECS[name].schema, StructField(_WRITE_NUMBER_COLUMN, INT)]
        )
        sort_columns = BUCKET_SORT_COLUMNS[name]
        relative_paths = [folder.removeprefix(f"{self.root}/") for folder in folders]
        df = read_buckets(
            self.spark,
            self._location,
            relative_paths,
            schema,
            sort_columns,
            num_buckets,
        )
        if predicate is not None:
            df = df.where(predicate)
        if any(write.mode == UPSERT for write in deltas):
            latest_version = F.max(_WRITE_NUMBER_COLUMN).over(
                Window.partitionBy(*sort_columns, *TABLE_SPECS[name].key)
            )
            df = df.withColumn(
                _WRITE_NUMBER_COLUMN, col(_WRITE_NUMBER_COLUMN) == latest_version
            ).where(_WRITE_NUMBER_COLUMN)
        return df.drop(_WRITE_NUMBER_COLUMN)

    def _combine(
        self,
        name: str,
        partition_folders: list[str],
        writes: list[Write],
        predicate: Column | None = None,
    ) -> DataFrame:
        """Merge partitions with later writes, letting upserts replace earlier rows by key."""

        def scan(folders: list[str]) -> DataFrame:
            df = self._scan(name, folders)
            return df if predicate is None else df.where(predicate)

        base_folders = partition_folders + [
            write.folder for write in writes if write.mode != UPSERT
        ]
        upserts = [write for write in writes if write.mode == UPSERT]
        if not upserts:
            return scan(base_folders)
        if not base_folders and len(upserts) == 1:
            return scan([upserts[0].folder])
        df, key = scan(base_folders), TABLE_SPECS[name].key
        if (bitmaps_df := self._updated_ids(name, upserts)) is not None:
            is_superseded = bitmap_join_condition(*key) & (
                col(f"_key_{_WRITE_NUMBER_COLUMN}") > col(_WRITE_NUMBER_COLUMN)
            )
            df = self._numbered(name, df, upserts).join(
                bitmaps_df, is_superseded, "left_anti"
            )
            return (df if predicate is None else df.where(predicate)).drop(
                _WRITE_NUMBER_COLUMN
            )
        updates_df = scan([write.folder for write in upserts])
        unchanged_df = df.join(updates_df, key, "left_anti")
        if len(upserts) > 1:
            versioned_dfs = (
                scan([write.folder]).withColumn(_WRITE_NUMBER_COLUMN, lit(write.number))
                for write in upserts
            )
            updates_df = last_per_key(
                reduce(DataFrame.union, versioned_dfs), key, [_WRITE_NUMBER_COLUMN]
            )
        return updates_df.drop(_WRITE_NUMBER_COLUMN).unionByName(unchanged_df)

    def _updated_ids(self, name: str, upserts: list[Write]) -> DataFrame | None:
        """Return each upsert's key bitmaps, used to drop superseded rows without a shuffle.

        Returns None if the upserts are small, or the key is not a single bigint unique within each.
        """
        (key_column, *other_key_columns), schema = TABLE_SPECS[name]
        if other_key_columns or schema[key_column].dataType != LONG:
            return None
        cached_upserts, bitmaps_df = self._masks.get(name, (None, None))
        if cached_upserts != upserts:
            bitmaps_df = None
            if sum(self._files.size(write.folder) for write in upserts) > SMALL_UPDATES:
                updates_df = self._numbered(name, self._scan(name, []), upserts)
                bitmaps_df = broadcast_if_small(
                    build_key_bitmaps(updates_df, key_column, [_WRITE_NUMBER_COLUMN])
                )
                bitmaps_df = (
                    bitmaps_df if bitmaps_df.where("_repeats").isEmpty() else None
                )
            self._masks[name] = upserts, bitmaps_df
        return bitmaps_df

    def _prepare_change(self, name: str) -> None:
        """Copy an input table into the store before its first change, or compact a fragmented one."""
        current_writes = self._current(name)
        if len(_get_unpartitioned_writes(current_writes)) >= self.compact_after:
            # Readers may still be using the current folders, so only older ones are deleted.
            self._remove_own_unused(name)
            self.compact(name)
        elif not current_writes and name in INPUT_SCHEMAS:
            self.replace(name, self[name])

    def _new_folder(
        self, name: str, mode: str, label: str, num_buckets: int | None = None
    ) -> str:
        next_version = (
            max((write.number for write in self._writes(name)), default=0) + 1
        )
        if num_buckets is None and name in BUCKET_SORT_COLUMNS:
            num_buckets = _get_bucket_count(self._current(name))
        mode_spec = f"{mode}.{num_buckets}" if num_buckets else mode
        return f"{self.root}/{name}/{next_version:08d}-{mode_spec}" + (
            f"-{label}" if label else ""
        )

    def _write(
        self,
        name: str,
        mode: str,
        rows: DataFrame,
        label: str = "",
        num_buckets: int | None = None,
    ) -> DataFrame:
        if name in TABLE_SPECS:
            rows = conform_to_schema(rows, TABLE_SPECS[name].schema)
        folder = self._new_folder(name, mode, label, num_buckets)
        self.write_files(rows, folder)
        self._published(name, folder)
        folders = (
            self._periods_of(Write.of(folder)).values()
            if mode in BY_PERIOD
            else [folder]
        )
        return self.spark.read.schema(rows.schema).parquet(*folders)

    def _publish_empty(self, name: str, mode: str, label: str = "") -> None:
        folder = self._new_folder(name, mode, label)
        self._files.touch(folder + _SUCCESS_MARKER)
        self._published(name, folder)

    def _published(self, name: str, folder: str) -> None:
        self._own_folders.add(folder)
        log.debug("wrote %s", folder)
        for listener in list(_WRITE_LISTENERS.get(self._location, ())):
            listener(name)

    def _remove_own_unused(self, name: str) -> None:
        for folder in self.unused_folders(name):
            if folder.partition(f"/{_PERIOD_COLUMN}=")[0] in self._own_folders:
                self._files.remove(folder)
                self._own_folders.discard(folder)


def _get_unpartitioned_writes(writes: list[Write]) -> list[Write]:
    """Return the writes that have not been compacted into partitions."""
    last_partitioned_version = max(
        (write.number for write in writes if write.mode in BY_PERIOD), default=0
    )
    return [write for write in writes if write.number > last_partitioned_version]


def _get_bucket_count(writes: list[Write]) -> int:
    """Return the bucket count shared by a table's current writes, or 0 if it is not bucketed."""
    return writes[0].buckets if writes else 0


def _period_partition_expr(name: str) -> Column:
    time_column, prefix_length, _ = PARTITION_LAYOUTS[name]
    return coalesce(
        col(time_column).cast("string").substr(1, prefix_length), lit("none")
    ).alias(_PERIOD_COLUMN)


def _repartition_for_write(rows: DataFrame, write: Write) -> DataFrame:
    """Repartition rows for writing: one task per bucket, or rebalanced by partition size."""
    if write.mode in BY_PERIOD:
        rows = rows.select("*", _period_partition_expr(write.table))
    if write.buckets:
        versioned_df = rows.withColumn(_WRITE_NUMBER_COLUMN, lit(write.number))
        return versioned_df.repartition(
            write.buckets, BUCKET_SORT_COLUMNS[write.table][0]
        )
    if write.mode in BY_PERIOD:
        sort_exprs = map(expr, PARTITION_LAYOUTS[write.table].order)
        return rows.hint("rebalance", _PERIOD_COLUMN).sortWithinPartitions(
            _PERIOD_COLUMN, *sort_exprs
        )
    return rows
