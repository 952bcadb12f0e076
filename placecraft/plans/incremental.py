"""Incremental, restartable application of the listing change feed.

The merge state lives in a folder of versions.  Each batch reads the newest
committed version, merges the changes whose ``change_id`` lies above that
version's high-water mark, writes the result to a new folder and then
appends one row to the commit log.  A stop between the write and the
commit leaves an unreferenced folder; the rerun repeats the batch, and
because the merge keeps the greatest version per key, a change applied
twice has no further effect.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from placecraft.operators.changes import (
    changed_counts,
    initial_state,
    merge_changes,
    places_now,
    publish,
    replaced_places,
)
from placecraft.operators.profiling import district_type_counts, summary_of_counts

COMMIT_LOG = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("high_water", T.LongType()),
    ]
)


def next_batch(changes: DataFrame, high_water: int | None, batch_ids: int) -> tuple[DataFrame | None, int | None]:
    """The next ``batch_ids`` ids of pending changes and their upper end; (None, None) at the end of the feed."""
    pending = changes if high_water is None else changes.where(F.col("change_id") > F.lit(high_water))
    low = pending.agg(F.min("change_id")).first()[0]
    if low is None:
        return None, None
    high = low + batch_ids - 1
    return pending.where(F.col("change_id") <= F.lit(high)), high


def last_commit(spark: SparkSession, state_dir: str):
    # Appending no rows creates the log on first use, so reading it never fails.
    spark.createDataFrame([], COMMIT_LOG).write.mode("append").parquet(f"{state_dir}/commits")
    log = spark.read.schema(COMMIT_LOG).parquet(f"{state_dir}/commits")
    rows = log.orderBy(F.desc("version")).limit(1).collect()
    return rows[0] if rows else None


def apply_changes_incrementally(
    spark: SparkSession,
    listings: DataFrame,
    changes: DataFrame,
    state_dir: str,
    batch_ids: int = 1_000_000,
    max_batches: int | None = None,
) -> DataFrame:
    """Merge pending changes in ``change_id`` ranges of ``batch_ids`` and publish the catalogue.

    Each range starts at the lowest pending id, whatever its sign, so gaps
    between ids cost nothing.

    ``max_batches`` stops early (as a crash would); calling again resumes at
    the first uncommitted range.
    """
    commit = last_commit(spark, state_dir)
    if commit is None:
        state_path = f"{state_dir}/state-{uuid.uuid4().hex[:12]}"
        initial_state(listings).write.mode("errorifexists").parquet(state_path)
        append_commit(spark, state_dir, 0, state_path, None)
        commit = last_commit(spark, state_dir)
    done = 0
    while max_batches is None or done < max_batches:
        batch, high = next_batch(changes, commit.high_water, batch_ids)
        if batch is None:
            break
        state = spark.read.parquet(commit.path)
        new_path = f"{state_dir}/state-{uuid.uuid4().hex[:12]}"
        merge_changes(state, batch).write.mode("errorifexists").parquet(new_path)
        append_commit(spark, state_dir, commit.version + 1, new_path, high)
        commit = last_commit(spark, state_dir)
        done += 1
    return publish(spark.read.parquet(commit.path))


def refresh_district_summary(
    spark: SparkSession,
    listings: DataFrame,
    changes: DataFrame,
    state_dir: str,
    batch_ids: int = 1_000_000,
    max_batches: int | None = None,
) -> DataFrame:
    """The district summary after the pending changes, kept up to date by counting only what they alter.

    The catalogue is counted once, by district and type.  Each batch then
    looks up what its places were before, takes them out of the counts and
    adds what they became; a change older than the one a place has already
    alters nothing.  A version holds the counts and the batch's places, and
    counts only once it is committed, so a rerun after a stop counts no change
    twice.  ``max_batches`` stops early.
    """
    commit = last_commit(spark, state_dir)
    if commit is None:
        path = f"{state_dir}/summary-{uuid.uuid4().hex[:12]}"
        places_now(listings).write.parquet(f"{path}/places")
        district_type_counts(spark.read.parquet(f"{path}/places")).write.parquet(f"{path}/counts")
        append_commit(spark, state_dir, 0, path, None)
        commit = last_commit(spark, state_dir)
    done = 0
    while max_batches is None or done < max_batches:
        batch, high = next_batch(changes, commit.high_water, batch_ids)
        if batch is None:
            break
        versions = [r.path for r in spark.read.schema(COMMIT_LOG).parquet(f"{state_dir}/commits").collect()]
        known = spark.read.parquet(*[f"{v}/places" for v in versions])
        path = f"{state_dir}/summary-{uuid.uuid4().hex[:12]}"
        replaced_places(known, batch).write.parquet(f"{path}/places")
        counts = spark.read.parquet(f"{commit.path}/counts")
        changed_counts(counts, spark.read.parquet(f"{path}/places")).write.parquet(f"{path}/counts")
        append_commit(spark, state_dir, commit.version + 1, path, high)
        commit = last_commit(spark, state_dir)
        done += 1
    return summary_of_counts(spark.read.parquet(f"{commit.path}/counts"))


def append_commit(spark: SparkSession, state_dir: str, version: int, path: str, high_water: int | None) -> None:
    row = spark.createDataFrame([(version, path, high_water)], COMMIT_LOG)
    row.coalesce(1).write.mode("append").parquet(f"{state_dir}/commits")
