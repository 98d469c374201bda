"""Parquet output tables that tolerate failed, retried and replayed writes.

Every write goes to a new folder and is committed only once Spark writes its ``_SUCCESS`` marker
there. Nothing is overwritten or deleted. A table supports one writer at a time; a compaction and
any number of readers may run concurrently with it.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    asc,
    broadcast,
    col,
    concat_ws,
    desc,
    lit,
    pmod,
    struct,
    substring_index,
    transform,
)
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from offerloom.functions.ids import row_hash
from offerloom.operators.joins import can_broadcast, lookup_join
from offerloom.operators.ranking import top_k
from offerloom.session import materialize
from offerloom.sources.files import HadoopFileSystem

MIN_LOOKUP_BUCKETS = 8
# A batch with more keys than this touches nearly every file, so its keys are not pushed down as a filter.
MAX_LISTED_KEYS = 200
PAGE_ROWS = (
    1_000  # rows per Parquet page, the minimum read for a key lookup in a sorted file
)
_BUCKET_COLUMN = "lookup_bucket"
_ADDED, _FULL = "added", "full"
_CREATED = "created"


class Version(NamedTuple):
    """A committed write: either rows ``added`` to the table or a ``full`` snapshot of it."""

    number: int
    revision: int  # incremented by a compaction, which reuses the number of the last write it covers
    kind: str
    label: str
    attempt: str

    @classmethod
    def from_folder(cls, name: str) -> Version:
        """Parse a version from its folder name. The inverse of :attr:`folder`."""
        number, revision, *rest = name.split(".")
        return cls(int(number), int(revision), *rest)

    @property
    def folder(self) -> str:
        """The name of the folder that holds this version."""
        return f"{self.number:010d}.{self.revision}.{self.kind}.{self.label}.{self.attempt}"


class Table:
    """A table with atomic append and replace operations.

    Writes with a ``label`` are idempotent. With ``lookup_by``, files are sorted and full snapshots
    are bucketed by that column, so :meth:`read_for` can skip most of the data.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType | None = None,
        lookup_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.lookup_by = lookup_by
        self._files = HadoopFileSystem(spark, path)

    def versions(self) -> list[Version]:
        """Return all committed versions, oldest first."""
        markers = self._files.glob(f"{self.path}/*/_SUCCESS")
        return sorted(Version.from_folder(marker.split("/")[-2]) for marker in markers)

    def live_versions(self, before: str | None = None) -> list[Version]:
        """Return the versions that make up the table, either now or prior to the write labelled ``before``."""
        live, versions = [], self._newest_first()
        if before:
            cutoff = next(
                version.number
                for version in self._newest_first()
                if version.label == before
            )
            versions = (version for version in versions if version.number < cutoff)
        for version in versions:
            live.append(version)
            if version.kind == _FULL:
                break
        return live[::-1]

    def last_version(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self._newest_first(), None)

    def obsolete_folders(self) -> list[str]:
        """Return the folders that new readers no longer use, for a retention job to delete."""
        live = self.live_versions()
        return [
            self._folder(version)
            for version in self.versions()
            if live and version < live[0]
        ]

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.last_version() is not None

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        return bool(self._files.glob(f"{self.path}/*.*.*.{label}.*/_SUCCESS"))

    def stored_schema(self) -> StructType:
        """Return the schema of the latest data files, or the configured schema if there are none."""
        for version in self._newest_first():
            # An empty bucketed write produces only a _SUCCESS marker.
            if self._files.glob(f"{self._folder(version)}/[^_.]*"):
                return (
                    self.spark.read.parquet(self._folder(version))
                    .drop(_BUCKET_COLUMN)
                    .schema
                )
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return self.schema

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self.read_versions(self.live_versions())

    def read_versions(self, versions: Sequence[Version]) -> DataFrame:
        """Read only the given versions."""
        return self._scan(versions).drop(_BUCKET_COLUMN)

    def read_for(self, value: str) -> DataFrame:
        """Read rows where ``lookup_by`` equals ``value``, pruning to a few row groups of one bucket."""
        return self.read_where(self.live_versions(), {self.lookup_by: [value]})

    def read_where(
        self, versions: Sequence[Version], filters: Mapping[str, Collection[str]]
    ) -> DataFrame:
        """Read rows of ``versions`` whose column values are in ``filters``, skipping non-matching buckets and pages."""
        df = self._scan(versions)
        for name, values in filters.items():
            df = df.where(col(name).isin(list(values)))
        if filters.get(self.lookup_by):
            num_buckets = substring_index(_BUCKET_COLUMN, "-", -1).cast("int")
            buckets = transform(
                lit(list(filters[self.lookup_by])),
                lambda value: _bucket_name(value, num_buckets),
            )
            df = df.where(
                col(_BUCKET_COLUMN).isNull()
                | array_contains(buckets, col(_BUCKET_COLUMN))
            )
        return df.drop(_BUCKET_COLUMN)

    def read_last_write(self) -> DataFrame:
        """Read the rows of the latest write."""
        latest = self.last_version()
        return self.read_versions([latest] if latest else [])

    def loads_missing_from(self, consumer: Table) -> Iterator[tuple[str, DataFrame]]:
        """Yield the label and rows of each write after the last one whose label ``consumer`` has committed."""
        consumed_labels = {version.label for version in consumer.versions()}
        versions = self.versions()
        start = max(
            (
                i + 1
                for i, version in enumerate(versions)
                if version.label in consumed_labels
            ),
            default=0,
        )
        for version in versions[start:]:
            yield version.label, self.read_versions([version])

    def append(self, df: DataFrame, label: str | None = None) -> Table:
        """Append ``df`` to the table."""
        return self._commit(df, _ADDED, label)

    def append_new(self, df: DataFrame, key: Sequence[str]) -> Table:
        """Append rows whose ``key`` is not in the table yet. Skip the write if the table exists and none are new."""
        if self.exists():
            df = materialize(
                df.join(self.read().select(*key), list(key), "left_anti").select(
                    *df.columns
                )
            )
            if df.isEmpty():
                return self
        return self.append(df)

    def replace(self, df: DataFrame, label: str | None = None) -> Table:
        """Replace the table contents with ``df``."""
        return self._commit(df, _FULL, label)

    def rewrite(self, df: DataFrame, through: Version) -> None:
        """Supersede all versions up to and including ``through`` with ``df``. Later writes still apply."""
        self._write(
            df,
            through._replace(
                revision=through.revision + 1, kind=_FULL, attempt=_random_name()
            ),
        )

    def next_number(self) -> int:
        """Return the version number of the next write."""
        latest = self.last_version()
        return latest.number + 1 if latest else 1

    def _newest_first(self) -> Iterator[Version]:
        """Yield committed versions, newest first. Markers are checked lazily, as a stream writes thousands a day."""
        for folder in self._files.glob_backwards(f"{self.path}/*.*.*.*.*"):
            if self._files.exists(f"{folder}/_SUCCESS"):
                yield Version.from_folder(folder.rpartition("/")[2])

    def _commit(self, df: DataFrame, kind: str, label: str | None) -> Table:
        if label is not None and not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        if label is None or not self.has(label):
            attempt = _random_name()
            self._write(
                df,
                Version(
                    self.next_number(), 0, kind, label or f"load-{attempt}", attempt
                ),
            )
        return self

    def _write(self, df: DataFrame, version: Version) -> None:
        if self.schema is None:
            self.schema = df.schema.toNullable()
        df = df.select(*self.schema.names).to(self.schema)
        if self._is_bucketed(version):
            writer = self._in_buckets(df).write.partitionBy(_BUCKET_COLUMN)
        else:
            writer = (
                df.sortWithinPartitions(self.lookup_by) if self.lookup_by else df
            ).write
        if self.lookup_by:
            writer = writer.option("parquet.page.row.count.limit", PAGE_ROWS)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            self._folder(version)
        )

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        """Bucket and sort by ``lookup_by``, with one bucket per core and at least ``MIN_LOOKUP_BUCKETS``.

        Larger tables are written by larger clusters, so the data read per lookup stays about the same.
        """
        num_buckets = max(
            MIN_LOOKUP_BUCKETS, self.spark.sparkContext.defaultParallelism
        )
        bucketed = df.withColumn(
            _BUCKET_COLUMN, _bucket_name(col(self.lookup_by), lit(num_buckets))
        )
        # Use the row hash as the last range key to spread a skewed value across many files.
        partitioned = bucketed.repartitionByRange(
            _BUCKET_COLUMN, self.lookup_by, row_hash(df)
        )
        return partitioned.sortWithinPartitions(_BUCKET_COLUMN, self.lookup_by)

    def _scan(self, versions: Sequence[Version]) -> DataFrame:
        """Read ``versions`` with the bucket column, which is null for unbucketed writes."""
        if self.schema is None:
            self.schema = self.stored_schema()
        unbucketed_folders = [
            self._folder(version)
            for version in versions
            if not self._is_bucketed(version)
        ]
        dfs = [
            self._read_folders(self._folder(version))
            for version in versions
            if self._is_bucketed(version)
        ]
        if unbucketed_folders or not dfs:
            dfs.append(self._read_folders(*unbucketed_folders))
        return reduce(DataFrame.unionByName, dfs)

    def _read_folders(self, *folders: str) -> DataFrame:
        if folders:
            df = self.spark.read.schema(self.schema).parquet(*folders)
        else:
            df = self.spark.createDataFrame([], self.schema).limit(0)
        return (
            df
            if _BUCKET_COLUMN in df.columns
            else df.withColumn(_BUCKET_COLUMN, lit(None).cast("string"))
        )

    def _is_bucketed(self, version: Version) -> bool:
        return self.lookup_by is not None and version.kind == _FULL

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{version.folder}"


class KeyedTable:
    """A merge-on-read table with one row per ``key``. An upsert writes only its own rows.

    By default, the last write of a key wins. If ``precedence`` names columns, the row with the highest
    values in them wins instead, regardless of write order, and rewriting a row has no effect.
    With ``compact_after``, the table compacts automatically once it has more than that many live versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        *,
        precedence: Sequence[str] = (),
        lookup_by: str | None = None,
        compact_after: int | None = 100,
    ):
        self.key = list(key)
        self.precedence = list(precedence)
        self.compact_after = compact_after
        fields = [
            StructField(
                field.name,
                field.dataType,
                metadata={"key": True} if field.name in key else None,
            )
            for field in StructType.fromDDL(schema)
        ]
        self.columns = [field.name for field in fields]
        metadata_fields = [
            StructField("_write_no", LongType()),
            StructField("_removed", BooleanType()),
        ]
        self.log = Table(spark, path, StructType(fields + metadata_fields), lookup_by)

    def create(self) -> None:
        """Create an empty table if none exists. Raise ValueError if the existing table has a different schema."""
        if not self.log.exists():
            self.log.append(self.log.read(), _CREATED)
        elif self.log.stored_schema().simpleString() != self.log.schema.simpleString():
            raise ValueError(
                f"{self.log.path} holds a table with other columns than {self.columns}"
            )

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally semi-joined with ``matching`` on the key columns it contains."""
        versions = self.log.live_versions()
        if matching is None or not versions:
            return self._all_winners(versions).select(*self.columns)
        join_cols = [name for name in self.key if name in matching.columns]
        keys = materialize(matching.select(*join_cols).distinct())
        string_cols = [name for name, dtype in keys.dtypes if dtype == "string"]
        key_rows = keys.select(*string_cols).take(MAX_LISTED_KEYS + 1)
        filters = {
            name: {row[name] for row in key_rows} - {None}
            for name in string_cols
            if len(key_rows) <= MAX_LISTED_KEYS
        }
        df = lookup_join(
            self.log.read_where(versions, filters), keys, join_cols, "left_semi"
        )
        return self._winners(df, versions).select(*self.columns)

    def read_before(self, label: str) -> DataFrame:
        """Read the table as it was before the committed write with this label."""
        return self._all_winners(self.log.live_versions(before=label)).select(
            *self.columns
        )

    def read_for(self, value: str) -> DataFrame:
        """Read the current rows where ``lookup_by`` equals ``value``."""
        versions = self.log.live_versions()
        df = self.log.read_for(value)
        if not self._is_merged(versions):
            # A row may have been superseded by one with a different lookup value.
            candidates = self._possible_successors(versions).where(
                ~col(self.log.lookup_by).eqNullSafe(value)
            )
            df = df.unionByName(
                lookup_join(
                    candidates, df.select(*self.key).distinct(), self.key, "left_semi"
                )
            )
        return (
            self._winners(df, versions)
            .where(col(self.log.lookup_by) == value)
            .select(*self.columns)
        )

    def upsert(
        self, df: DataFrame, label: str | None = None, remove: Column | None = None
    ) -> KeyedTable:
        """Upsert ``df``, deleting the keys of rows for which ``remove`` is true.

        Without ``precedence``, keys must be unique in ``df``.
        """
        self.log.append(self._stamped(df, remove), label)
        if self.compact_after and len(self.log.live_versions()) > self.compact_after:
            self.compact()
        return self

    def replace(self, df: DataFrame, label: str | None = None) -> KeyedTable:
        """Replace the table contents with ``df``, which must have unique keys."""
        self.log.replace(self._stamped(df), label)
        return self

    def seed(self, df: DataFrame) -> KeyedTable:
        """Load ``df``, which must have unique keys, unless the table has already been written to."""
        is_new = all(version.label == _CREATED for version in self.log.versions())
        return self.replace(df) if is_new else self

    def compact(self) -> None:
        """Rewrite the table with one row per key, unless it is already compacted."""
        versions = self.log.live_versions()
        if versions and versions[-1].kind != _FULL:
            self.log.rewrite(self._all_winners(versions), through=versions[-1])

    def _stamped(self, df: DataFrame, remove: Column | None = None) -> DataFrame:
        is_removed = lit(False) if remove is None else remove.eqNullSafe(True)
        return df.withColumns(
            {"_write_no": lit(self.log.next_number()), "_removed": is_removed}
        )

    def _is_merged(self, versions: Sequence[Version]) -> bool:
        return not versions or (
            len(versions) == 1 and (versions[0].kind == _FULL or not self.precedence)
        )

    def _winners(self, df: DataFrame, versions: Sequence[Version]) -> DataFrame:
        if not self._is_merged(versions):
            order_by = (
                [*map(desc, self.precedence), asc("_write_no")]
                if self.precedence
                else [desc("_write_no")]
            )
            df = top_k(df, self.key, order_by, 1, "_place").drop("_place")
        return df.where(~col("_removed"))

    def _all_winners(self, versions: Sequence[Version]) -> DataFrame:
        """Merge ``versions`` into the current row for each key.

        If few keys of a large table have changed since compaction, the unchanged rows avoid a shuffle.
        """
        df = self.log.read_versions(versions)
        if len(versions) > 1 and versions[0].kind == _FULL and not can_broadcast(df):
            changed_keys = self.log.read_versions(versions[1:]).select(
                struct(*self.key).alias("_key")
            )
            if can_broadcast(changed_keys):
                join_condition = struct(*self.key) == col("_key")
                merged = self._winners(
                    df.join(broadcast(changed_keys), join_condition, "left_semi"),
                    versions,
                )
                return df.join(
                    broadcast(changed_keys), join_condition, "left_anti"
                ).unionByName(merged)
        return self._winners(df, versions)

    def _possible_successors(self, versions: Sequence[Version]) -> DataFrame:
        """Return rows added since the last compaction, plus compacted rows that may take precedence over them."""
        added = self.log.read_versions(
            [version for version in versions if version.kind == _ADDED]
        )
        if not self.precedence or versions[0].kind != _FULL:
            return added
        leading_col = col(self.precedence[0])
        compacted = self.log.read_versions(versions[:1])
        if added.where(leading_col.isNull()).isEmpty():
            compacted = compacted.where(
                leading_col >= added.agg(F.min(leading_col)).scalar()
            )
        return added.unionByName(compacted)


def _bucket_name(value: Column, num_buckets: Column) -> Column:
    """Return a bucket name such as ``3-of-8``. It includes the bucket count, so the count can vary per write."""
    return concat_ws("-of-", pmod(F.hash(value), num_buckets), num_buckets)


def _random_name() -> str:
    return uuid.uuid4().hex[:12]
