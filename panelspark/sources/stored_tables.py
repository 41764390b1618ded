"""Versioned Parquet tables for incremental jobs.

Each version is a directory that is committed atomically. Writes are idempotent: writing an existing
version is a no-op, so a batch can be replayed after any failure.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, min_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from panelspark.errors import PanelError
from panelspark.operators.frames import quoted, union_all
from panelspark.operators.skew import LookupTable, BitmapJoinFilter
from panelspark.sources.folders import Folder

_TOMBSTONE_COL = "_removed"
_BUCKET_COL = "_bucket"
_NUM_BUCKETS = 1024


class AppendTable:
    """An append-only table that any Parquet reader sees as partitioned by ``version``."""

    def __init__(self, folder: Folder, partition_by: Sequence[str] = ()):
        self.folder = folder
        self.partition_by = partition_by
        self._schema: StructType | None = None

    def append(self, version: int, rows: DataFrame) -> None:
        """Append the rows as ``version``, unless that version already exists."""
        self._schema = rows.schema
        if not self.folder.has(f"version={version}"):
            self.folder.publish_table(f"version={version}", rows, *self.partition_by)

    def read(self, version: int | None = None) -> DataFrame:
        """Read one version, or by default all versions with a ``version`` column."""
        reader = self.folder.spark.read
        path = (
            self.folder.path
            if version is None
            else self.folder.path_of(f"version={version}")
        )
        return (reader.schema(self._schema) if self._schema else reader).parquet(path)


class AffectedKeys(LookupTable):
    """The distinct values of one key column affected by a batch, used to prune reads of an ``UpsertTable``."""

    def __init__(self, values: DataFrame):
        super().__init__(values.distinct(), values.columns)

    @cached_property
    def in_buckets(self) -> Column:
        """A pushdown predicate that lets Parquet skip the parts of a file containing none of the keys."""
        buckets = [
            str(bucket)
            for (bucket,) in self.table.select(_bucket(*self.on)).distinct().collect()
        ]
        return (
            expr(f"{_BUCKET_COL} IN ({', '.join(['-1', *buckets])})")
            if len(buckets) < _NUM_BUCKETS / 2
            else lit(True)
        )

    def narrow(self, rows: DataFrame, row_id_cols: Sequence[str]) -> DataFrame:
        """Return the rows matching the keys, prefiltering with a bitmap if there are too many keys to broadcast."""
        return self.join(
            (
                rows
                if self.is_small
                else BitmapJoinFilter(self.table, self.on).passed(rows)
            ),
            row_id_cols,
        )


class UpsertTable:
    """A merge-on-read table with one row per key, where each version writes only the changed rows.

    Reads apply the subsequent deltas to the latest snapshot. Once there are ``max_changes`` deltas, they are
    compacted into one; the snapshot is rewritten only when the deltas have at least as many rows as it does.
    Files are sorted by a hash bucket of the first key column. Earlier versions remain readable.
    """

    def __init__(self, folder: Folder, key: Sequence[str], max_changes: int = 16):
        self.folder = folder
        self.key = list(key)
        self.max_changes = max_changes
        self._schema: StructType | None = None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.folder.names())

    def has(self, version: int) -> bool:
        """Return whether the given version has been committed."""
        return self.folder.has(
            _format_version_name("snapshot", version)
        ) or self.folder.has(_format_version_name("changes", version))

    def replace(self, version: int, rows: DataFrame) -> None:
        """Write the rows as a full snapshot at ``version``."""
        self._schema = rows.schema
        if not self.has(version):
            self._write(_format_version_name("snapshot", version), rows)

    def upsert(
        self, version: int, rows: DataFrame, removed: Column | None = None
    ) -> None:
        """Upsert the rows, one per key, as ``version``, deleting the keys of rows where ``removed`` is true."""
        self._schema = rows.schema
        if self.has(version):
            return
        self._write(
            _format_version_name("changes", version),
            rows.withColumn(_TOMBSTONE_COL, lit(False) if removed is None else removed),
        )
        snapshot, deltas = self._layers(version)
        if len(deltas) < self.max_changes:
            return
        if (
            snapshot
            and self._read(snapshot).count()
            > union_all(map(self._read, deltas)).count()
        ):
            self._write(
                _format_version_name("merged", version),
                self._latest(list(map(self._read, deltas))),
            )
        else:
            self._write(_format_version_name("snapshot", version), self.read(version))

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted in ``version``, excluding deletes."""
        return (
            self._read(_format_version_name("changes", version))
            .filter(~col(_TOMBSTONE_COL))
            .drop(_TOMBSTONE_COL)
        )

    def read(
        self, version: int | None = None, touched: AffectedKeys | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest.

        If ``touched`` is given, the snapshot and each delta are filtered at scan time to those values
        of the first key column.
        """

        def scan(name: str) -> DataFrame:
            return (
                touched.narrow(self._read(name, touched.in_buckets), self.key)
                if touched
                else self._read(name)
            )

        snapshot, deltas = self._layers(version)
        if not deltas and not snapshot:
            raise PanelError(f"{self.folder.path} holds no table yet")
        dfs = [scan(snapshot)] if snapshot else []
        if deltas:
            changes_df = self._latest(list(map(scan, deltas)))
            if touched:
                unchanged_dfs = (
                    snapshot_df.join(
                        changes_df.select(*self.key), self.key, "left_anti"
                    )
                    for snapshot_df in dfs
                )
            else:
                unchanged_dfs = map(
                    BitmapJoinFilter(changes_df, self.key).without_partner, dfs
                )
            dfs = [changes_df.filter(~col(_TOMBSTONE_COL)), *unchanged_dfs]
        return union_all(dfs).select(*map(quoted, self._schema.names))

    def superseded(self, version: int) -> list[str]:
        """Return the paths needed only by versions before ``version``. Deleting them expires those versions."""
        snapshot, deltas = self._layers(version)
        obsolete = (
            name
            for name in self.folder.names()
            if _parse_version(name) < version and name not in (snapshot, *deltas)
        )
        return list(map(self.folder.path_of, obsolete))

    def _latest(self, delta_dfs: list[DataFrame]) -> DataFrame:
        if len(delta_dfs) == 1:
            return delta_dfs[0]
        union_df = union_all(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(delta_dfs)
        )
        return (
            union_df.groupBy(*self.key)
            .agg(min_by(struct("*"), "_age").alias("row"))
            .select("row.*")
            .drop("_age")
        )

    def _layers(self, version: int | None) -> tuple[str | None, list[str]]:
        """Return the latest snapshot as of ``version``, if any, and the fewest deltas covering all changes since."""
        names = [
            name
            for name in self.folder.names()
            if version is None or _parse_version(name) <= version
        ]

        def list_entries_after(kind: str, *base_names: str) -> list[str]:
            base_version = max(map(_parse_version, base_names), default=-1)
            return [
                name
                for name in names
                if name.startswith(kind) and _parse_version(name) > base_version
            ]

        snapshot = list_entries_after("snapshot")[-1:]
        merged = list_entries_after("merged", *snapshot)[-1:]
        return next(iter(snapshot), None), merged + list_entries_after(
            "changes", *snapshot, *merged
        )

    def _write(self, name: str, rows: DataFrame) -> None:
        self.folder.publish_table(
            name,
            rows.withColumn(_BUCKET_COL, _bucket(self.key[0])).sortWithinPartitions(
                _BUCKET_COL
            ),
        )

    def _read(self, name: str, bucket_filter: Column | None = None) -> DataFrame:
        path = self.folder.path_of(name)
        spark = self.folder.spark
        if self._schema is None:
            self._schema = (
                spark.read.parquet(path).drop(_TOMBSTONE_COL, _BUCKET_COL).schema
            )
        file_schema = (
            StructType(list(self._schema))
            .add(_TOMBSTONE_COL, "boolean")
            .add(_BUCKET_COL, "integer")
        )
        df = spark.read.schema(file_schema).parquet(path)
        return (df if bucket_filter is None else df.filter(bucket_filter)).drop(
            _BUCKET_COL
        )


def _bucket(column: str) -> Column:
    return pmod(xxhash64(column), lit(_NUM_BUCKETS)).cast("int")


def _format_version_name(kind: str, version: int) -> str:
    return f"{kind}-{version:010d}"


def _parse_version(name: str) -> int:
    return int(name.partition("-")[2])
