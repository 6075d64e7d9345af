"""Reuse of an intermediate result under four policies.

A result that several consumers read can be recomputed by each of them
(``none``), cached in executor memory and disk (``cache``), written to the
checkpoint folder at once with its lineage cut (``checkpoint``), or written
there by the first action that needs it (``lazy_checkpoint``). **The policy
never changes an answer**; it only changes what is recomputed.

``materialize`` is a context manager so that a cache is released when the
consumers are done: a cache left behind would silently serve any equal plan
built later. Results meant to outlive the scope are pinned with ``pin``.

Checkpoints go to the folder the session names in ``spark.checkpoint.dir``
(on a cluster: shared, reliable storage, so a lost executor loses nothing).
"""

from __future__ import annotations

import enum
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Reuse(enum.Enum):
    NONE = "none"
    CACHE = "cache"
    CHECKPOINT = "checkpoint"
    LAZY_CHECKPOINT = "lazy_checkpoint"


POLICIES = (Reuse.NONE, Reuse.CACHE, Reuse.CHECKPOINT, Reuse.LAZY_CHECKPOINT)


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Read from the SparkContext (which takes ``spark.checkpoint.dir`` at start
    up). Only a local-mode session without one gets a fresh folder of its
    own; a cluster session without one is an error, because a folder local to
    one machine is not reachable from the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reportkit-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before using checkpoints")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location under the checkpoint folder for a written table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    The table cuts the lineage: a lost executor costs a reread, not the work before it.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pin(df: DataFrame) -> DataFrame:
    """Compute ``df`` now and cut its lineage; for small results that must outlive a scope.

    The result is held in the block store while it is checkpointed, so writing
    the checkpoint reads the computed rows instead of computing them again. The count
    before it is an ordinary action: it writes the lazy checkpoints that ``df`` builds on,
    which Spark skips below a result that is itself being checkpointed.
    """
    checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        held.count()
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


@contextmanager
def materialize(df: DataFrame, policy: Reuse | str) -> Iterator[DataFrame]:
    """Yield ``df`` materialized under ``policy``; release any cache on exit."""
    policy = Reuse(policy)
    if policy is Reuse.NONE:
        yield df
    elif policy is Reuse.CACHE:
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            yield cached
        finally:
            cached.unpersist()
    else:
        checkpoint_dir(df.sparkSession)
        yield df.checkpoint(eager=policy is Reuse.CHECKPOINT)


def across_policies(workload: Callable[[Reuse], DataFrame],
                    policies: tuple[Reuse, ...] = POLICIES) -> DataFrame:
    """Run ``workload`` once per policy and stack the results with a ``policy`` column.

    ``workload(policy)`` must return a result that stays valid after its own
    scope (for instance one returned through ``pin``).
    """
    out = None
    for policy in policies:
        tagged = workload(policy).select(F.lit(policy.value).alias("policy"), "*")
        out = tagged if out is None else out.unionByName(tagged)
    return out
