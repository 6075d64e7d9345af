"""Append-only, replay-safe storage for micro-batch outputs.

Every write goes to a fresh ``attempt=<id>`` folder and becomes visible only
once its row is appended to a small commit log; readers take, per batch or
version, the latest committed attempt. A batch replayed after a stop writes a
new attempt that supersedes the old one, so nothing is doubled and no folder
is ever deleted or overwritten. Three layouts make a Structured Streaming job
exactly-once with ``foreachBatch`` on plain Parquet:

* ``BatchPartitionedTable`` -- the rows of micro-batch ``N`` under
  ``batch_id=N``; readers see every batch, or only batches before ``N``.
* ``VersionedTable`` -- a table with one row per key kept as numbered
  versions; version ``N`` is built from the latest committed version before
  ``N`` plus the batch.
* ``PartitionedVersionedTable`` -- the same split into hash partitions with a
  versioned manifest, so a batch rewrites only the partitions it touches.

``RunningTotals`` keeps additive totals per key as a versioned table, beside the
updated totals that each batch emitted.

All live in folders the caller names (under the shared checkpoint folder on a
cluster), never on one machine's local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "batch_id"
ATTEMPT_COLUMN = "attempt"
_INIT_BATCH = -1
# So many tasks may share the writing of one hash partition.
WRITERS = 16


class CommitLog:
    """Which attempt of each batch or version is the live one."""

    SCHEMA = T.StructType([T.StructField("entry", T.LongType()), T.StructField("attempt", T.StringType()),
                           T.StructField("committed_at", T.TimestampType())])

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        spark.createDataFrame([], self.SCHEMA).write.mode("ignore").parquet(path)

    def commit(self, entry: int, attempt: str) -> None:
        row = self.spark.range(1).select(F.lit(entry).cast("long").alias("entry"), F.lit(attempt).alias("attempt"),
                                         F.current_timestamp().alias("committed_at"))
        row.write.mode("append").parquet(self.path)

    def live(self) -> DataFrame:
        """``entry, attempt``: the latest committed attempt of every entry."""
        log = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        latest = F.max_by("attempt", F.struct("committed_at", "attempt"))
        return log.groupBy("entry").agg(latest.alias("attempt"))

    def attempt_of(self, entry: int) -> str | None:
        row = self.live().filter(F.col("entry") == entry).first()
        return row.attempt if row else None

    def latest_entry(self, before: int | None = None) -> int | None:
        log = self.spark.read.schema(self.SCHEMA).parquet(self.path)
        if before is not None:
            log = log.filter(F.col("entry") < before)
        return log.agg(F.max("entry")).first()[0]


def _new_attempt() -> str:
    return uuid.uuid4().hex


class BatchPartitionedTable:
    """Rows appended per micro-batch under ``batch_id=N/attempt=A``, replay-safe."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.log = CommitLog(spark, f"{self.path}/_commits")
        # An uncommitted, empty marker lets readers open the table before the first batch.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(
            f"{self.path}/{BATCH_COLUMN}={_INIT_BATCH}/{ATTEMPT_COLUMN}=none")

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write ``rows`` as a new attempt of batch ``batch_id``, commit it and return what was written."""
        attempt = _new_attempt()
        folder = f"{self.path}/{BATCH_COLUMN}={batch_id}/{ATTEMPT_COLUMN}={attempt}"
        rows.select(*self.schema.fieldNames()).write.parquet(folder)
        self.log.commit(batch_id, attempt)
        return self.spark.read.schema(self.schema).parquet(folder)

    def read(self, before: int | None = None) -> DataFrame:
        schema = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType()),
                                                    T.StructField(ATTEMPT_COLUMN, T.StringType())])
        df = self.spark.read.schema(schema).parquet(self.path).filter(F.col(BATCH_COLUMN) > _INIT_BATCH)
        if before is not None:
            df = df.filter(F.col(BATCH_COLUMN) < before)
        live = self.log.live().select(F.col("entry").alias(BATCH_COLUMN), ATTEMPT_COLUMN)
        return df.join(live, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(BATCH_COLUMN, ATTEMPT_COLUMN)


class VersionedTable:
    """A keyed table kept as numbered versions; ``merge`` builds the next one."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType,
                 combine: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.combine = spark, path.rstrip("/"), schema, combine
        self.log = CommitLog(spark, f"{self.path}/_log")

    def latest_version(self, before: int | None = None) -> int | None:
        return self.log.latest_entry(before)

    def read(self, version: int | None = None) -> DataFrame:
        version = self.latest_version() if version is None else version
        attempt = None if version is None else self.log.attempt_of(version)
        if attempt is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/v={version}/{ATTEMPT_COLUMN}={attempt}")

    def merge(self, rows: DataFrame, version: int) -> DataFrame:
        """Write version ``version`` = ``combine(previous version ∪ rows)``; return it."""
        previous = self.read(self.latest_version(before=version))
        merged = self.combine(previous.unionByName(rows.select(*self.schema.fieldNames())))
        self.replace(merged, version)
        return self.read(version)

    def replace(self, rows: DataFrame, version: int) -> None:
        """Write ``rows`` as a new attempt of version ``version`` and commit it."""
        attempt = _new_attempt()
        rows.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/v={version}/{ATTEMPT_COLUMN}={attempt}")
        self.log.commit(version, attempt)


class PartitionedVersionedTable:
    """A keyed table split into hash partitions, rewritten only where a batch lands.

    A row's partition is a hash of its key, so it never moves. Rows live in
    ``v=N/attempt=A/part=P`` folders; a manifest (one row per partition:
    ``part, folder``) says which folder holds each partition's current rows,
    and is itself a versioned table. ``merge`` reads the
    partitions a batch touches, combines them with the batch, writes only
    those partitions and commits a new manifest; untouched partitions keep
    their files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, key: str,
                 combine: Callable[[DataFrame], DataFrame], partitions: int = 256):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, key
        self.combine, self.partitions = combine, partitions
        self._manifest_schema = T.StructType([T.StructField("part", T.IntegerType()),
                                              T.StructField("folder", T.StringType())])
        self._manifests = VersionedTable(spark, f"{self.path}/_manifest", self._manifest_schema, lambda df: df)

    def _part(self) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(self.partitions)).cast("int")

    def _manifest(self, before: int | None = None) -> dict[int, str]:
        version = self._manifests.latest_version(before=before)
        if version is None:
            return {}
        return {r.part: r.folder for r in self._manifests.read(version).collect()}

    def _read(self, manifest: dict[int, str], parts: set[int] | None = None) -> DataFrame:
        paths = [f"{folder}/part={p}" for p, folder in sorted(manifest.items()) if parts is None or p in parts]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        return self._read(self._manifest())

    def read_before(self, version: int) -> DataFrame:
        """The table as committed before ``version``."""
        return self._read(self._manifest(before=version))

    def merge(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Combine ``rows`` into the table, rewriting only touched partitions.

        Without a ``version`` the rows become the next one. A version that is given again
        replaces what it wrote before, so a replayed batch changes nothing.
        """
        if version is None:
            latest = self._manifests.latest_version()
            version = 0 if latest is None else latest + 1
        manifest = self._manifest(before=version)
        batch = rows.select(*self.schema.fieldNames())
        touched = {r[0] for r in batch.select(self._part()).distinct().collect()}
        merged = self.combine(self._read(manifest, touched).unionByName(batch))
        folder = f"{self.path}/v={version}/{ATTEMPT_COLUMN}={_new_attempt()}"
        # Several tasks write a large partition; Spark joins small ones into one task again.
        share = F.pmod(F.xxhash64(*self.schema.fieldNames()), F.lit(WRITERS))
        merged.withColumn("part", self._part()).repartition("part", share).write.partitionBy("part").parquet(folder)
        written = {r[0] for r in self.spark.read.parquet(folder).select("part").distinct().collect()}
        kept = {p: f for p, f in manifest.items() if p not in touched}
        kept.update({p: folder for p in written})
        self._manifests.replace(self.spark.createDataFrame(sorted(kept.items()), self._manifest_schema), version)
        return self.read()


class RunningTotals:
    """Additive totals per key, updated by micro-batches and emitted after each one.

    Each batch adds its changes (per key, additive measures) to the totals before it and
    writes the updated totals of the keys it touched, so its cost follows the number of keys
    and not that of earlier batches. A replayed batch starts from the same totals again.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], schema: T.StructType):
        self.keys = keys
        self.measures = [f for f in schema.fieldNames() if f not in keys]
        self.versions = VersionedTable(spark, f"{path}/totals", schema, self._sum)
        self.updates = BatchPartitionedTable(spark, f"{path}/updates", schema)

    def add(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Add this batch's changes; emit and return the updated totals of the keys it touched."""
        totals = self.versions.merge(changes, batch_id).alias("s")
        touched = changes.select(*self.keys).distinct().alias("t")
        # Keys match null-safely: a NULL key is a group of its own.
        same_key = [F.col(f"s.{k}").eqNullSafe(F.col(f"t.{k}")) for k in self.keys]
        return self.updates.write(totals.join(touched, same_key, "left_semi"), batch_id)

    def totals(self) -> DataFrame:
        return self.versions.read()

    def _sum(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*[F.sum(m).alias(m) for m in self.measures])
