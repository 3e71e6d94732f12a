"""Parquet tables with atomic, idempotent writes in named batches.

Plain Parquet folders cannot be updated in place, and an interrupted overwrite loses data. Each
batch is therefore written to a new folder and then published with a small commit marker file.
A batch whose name is already committed is skipped, so reruns and replayed micro-batches are
safe. Nothing is ever deleted. A table supports one writer at a time and any number of readers.

    table/batches/<name>.<attempt>/[stripe=<n>/]part-*.parquet
    table/commits/<sequence>.<append|upsert|replace>.<name>.<attempt>[.<first compacted sequence>]
"""

import json
import re
import uuid
from collections.abc import Callable, Iterable
from functools import cache
from itertools import takewhile
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanloom.operators.joins import repartition_by_key, key_set
from loanloom.session import estimate_size_bytes, settings
from loanloom.sources.filesystem import Location
from loanloom.sources.partitions import write_partitions

APPEND = "append"
UPSERT = "upsert"
REPLACE = "replace"

# Small batches are compacted once this many accumulate. Upserts are only merged into the base data
# once they reach this fraction of its size, which amortizes the cost of a full rewrite.
COMPACT_AFTER_BATCHES = 16
COMPACTION_THRESHOLD_RATIO = 0.1

# Contiguous key ranges are assigned round-robin to partitions (stripes) of roughly this size.
KEY_RANGE_BITS = 20
STRIPE_BYTES = 256 * 2**20
MAX_STRIPES = 2**16
# Appended rows are only shuffled by stripe if their files would otherwise average fewer rows.
MIN_FILE_ROWS = 100_000

# A rewrite splits each stripe into this many hash blocks and co-partitions the join on them.
# By default, Spark would shuffle both sides again on the full join key.
BLOCKS_PER_STRIPE = 32
COPARTITIONED_JOIN_CONF = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}

FILES = "_files"


class Commit(NamedTuple):
    """The fields encoded in a commit marker's file name."""

    sequence: str
    mode: str
    name: str
    attempt: str
    # If set, this batch supersedes earlier batches of the same kind from this sequence onward.
    folds: str = ""


class FileManifest(NamedTuple):
    """A batch's file statistics, stored in its commit marker to avoid a file listing."""

    size: int = 0
    stripes: int = 1


class BatchTable:
    """A table with the given ``schema`` at ``path``. Columns missing from a batch are null.

    Upserts require a ``key`` column and a ``resolve`` function that deduplicates rows by key.
    They are merge-on-read: an upsert writes only its own rows.
    ``by_key_range`` partitions a large table by its integer key so ``read_versions`` can prune it.
    If upserts only affect rows matching the ``replaceable`` predicate, other rows skip the join.
    ``renewed_by`` names a note that versions the replaceable rows: all of them must be rewritten
    when it changes and store it in a column of the same name. A read is then one filtered scan.

    Keyword arguments to a write are ``notes``: simple metadata values, such as the last assigned
    id, that are committed atomically with the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str | None = None,
        resolve: Callable[[DataFrame], DataFrame] | None = None,
        by_key_range: bool = False,
        replaceable: Column | bool = True,
        renewed_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.key = key
        self.resolve = resolve
        self.by_key_range = by_key_range
        self.replaceable = F.lit(replaceable).eqNullSafe(True)
        self.renewed_by = renewed_by
        self._contents: dict[Commit, dict[str, Any]] = {}
        self._markers = Location(spark, f"{path}/commits")
        self._known = self._find_commits("[0-9]*")

    def append(self, name: str, rows: DataFrame, **notes: Any) -> None:
        """Append rows. Their keys must not already exist in the table."""
        if not self.has(name):
            self._write(APPEND, name, rows, notes, arranged_in=self._arrangement(rows))

    def upsert(self, name: str, rows: DataFrame, **notes: Any) -> None:
        """Upsert rows. Conflicts with existing rows of the same key are resolved on read."""
        if self.key is None or self.resolve is None:
            raise ValueError(f"The table {self.path} has no key to upsert on")
        self._write(UPSERT, name, rows, notes)

    def replace(self, name: str, rows: DataFrame, **notes: Any) -> None:
        """Replace the table's contents with ``rows``, which may be derived from the table."""
        self._write(REPLACE, name, rows, notes)

    def rewrite(
        self, name: str, changes_df: DataFrame, join_fn: Callable[..., DataFrame]
    ) -> None:
        """Replace an integer-keyed table with ``join_fn(current_df, changes_df, on=columns)``.

        A single shuffle both co-partitions the join inputs and clusters the output by stripe.
        """
        num_stripes = self._stripes_for(changes_df)
        block_id = self._stripe(num_stripes) + num_stripes * F.pmod(
            F.xxhash64(self.key), BLOCKS_PER_STRIPE
        )

        def repartition_by_block(rows: DataFrame) -> DataFrame:
            return rows.withColumn("_block", block_id).repartition("_block")

        joined_df = join_fn(
            repartition_by_block(self.read()),
            repartition_by_block(changes_df),
            on=["_block", self.key],
        )
        with settings(self.spark, COPARTITIONED_JOIN_CONF):
            self._write(REPLACE, name, joined_df, {}, arranged_in=num_stripes)

    def has(self, name: str) -> bool:
        """Return whether a batch with this name has been committed."""
        return any(commit.name == name for commit in self._commits())

    def notes(self) -> dict[str, Any]:
        """Return the latest committed value of each metadata note."""
        commits = self._commits()
        metadata = self._content(commits[-1]) if commits else {}
        return {name: value for name, value in metadata.items() if name != FILES}

    def read(self, *columns: str) -> DataFrame:
        """Read the current snapshot. If given, ``columns`` must include those ``resolve`` uses."""
        columns = columns or self.schema.names
        base_commits, upsert_commits = self._live_commits()
        if not upsert_commits:
            return self._read(base_commits).select(*columns)
        if self.renewed_by:
            # Take the version from this snapshot, since a writer may have committed a newer batch.
            current_version = self._content(max(base_commits + upsert_commits))[
                self.renewed_by
            ]
            is_current = ~self.replaceable | (F.col(self.renewed_by) == current_version)
            return (
                self._read(base_commits + upsert_commits)
                .filter(is_current)
                .select(*columns)
            )

        changes_df = self._read(upsert_commits)

        def deduplicate(versions_df: DataFrame) -> DataFrame:
            return self.resolve(
                repartition_by_key(
                    versions_df.select(*columns), self.key, sized_like=changes_df
                )
            )

        if not base_commits:
            return deduplicate(changes_df).select(*columns)
        # Spark broadcasts a small set of changed keys, which avoids shuffling the unchanged rows.
        base_df = self._read(base_commits)
        changed_keys_df = key_set(changes_df, self.key, sized_like=changes_df)
        replaceable_df = base_df.filter(self.replaceable)
        immutable_df = base_df.filter(~self.replaceable)
        affected_df = replaceable_df.join(
            changed_keys_df, self.key, "left_semi"
        ).unionByName(changes_df)
        unchanged_df = replaceable_df.join(
            changed_keys_df, self.key, "left_anti"
        ).unionByName(immutable_df)
        return unchanged_df.select(*columns).unionByName(deduplicate(affected_df))

    def read_versions(
        self, before: str | None = None, keys_df: DataFrame | None = None
    ) -> DataFrame:
        """Read live row versions without deduplication, optionally as of ``before`` a named batch.

        If ``keys_df`` is given, return only matching keys. Files in other stripes are not listed.
        """
        base_commits, upsert_commits = self._live_commits(before)
        versions_df = self._read(
            base_commits + upsert_commits, keys_df if self.by_key_range else None
        )
        return (
            versions_df
            if keys_df is None
            else versions_df.join(keys_df, self.key, "left_semi")
        )

    def read_batch(self, name: str) -> DataFrame:
        """Read one batch as written, or return an empty DataFrame if it does not exist."""
        return self._read(commit for commit in self._commits() if commit.name == name)

    def compact(self) -> None:
        """Rewrite the table as a single batch, so reads scan few files and need no merge."""
        base_commits, upsert_commits = self._live_commits()
        if upsert_commits or len(base_commits) > 1:
            self.replace(f"compaction-{len(self._commits())}", self.read())

    def compact_if_due(self) -> None:
        """Compact when too many batches are live, at a cost proportional to the data written."""
        base_commits, upsert_commits = self._live_commits()
        meets_size_threshold = self._bytes(
            upsert_commits
        ) >= COMPACTION_THRESHOLD_RATIO * self._bytes(base_commits)
        if len(upsert_commits) >= COMPACT_AFTER_BATCHES and meets_size_threshold:
            self.compact()
        else:
            self._fold_newest(APPEND, base_commits)
            self._fold_newest(UPSERT, upsert_commits)

    def superseded_paths(self) -> list[str]:
        """List folders the current snapshot no longer uses. Delete them only while no job runs."""
        base_commits, upsert_commits = self._live_commits()
        live_commits = {*base_commits, *upsert_commits}
        return [
            self._folder(commit)
            for commit in self._commits()
            if commit not in live_commits
        ]

    def _fold_newest(self, mode: str, commits: list[Commit]) -> None:
        """Compact the newest batches, skipping leading ones larger than all later ones combined."""
        if len(commits) < COMPACT_AFTER_BATCHES:
            return
        while len(commits) > 2 and self._bytes(commits[:1]) > self._bytes(commits[1:]):
            commits = commits[1:]
        compacted_df = (
            self.resolve(self._read(commits)) if mode == UPSERT else self._read(commits)
        )
        self._write(
            mode, f"fold-{len(self._commits())}", compacted_df, {}, commits[0].sequence
        )

    def _write(
        self,
        mode: str,
        name: str,
        rows: DataFrame,
        notes: dict,
        compacted_from: str = "",
        arranged_in: int | None = None,
    ) -> None:
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", name, re.ASCII):
            raise ValueError(
                f"A batch name takes letters, digits, '_' and '-': {name!r}"
            )
        if self.has(name):
            return
        commit = Commit(
            self._next_sequence(), mode, name, uuid.uuid4().hex, compacted_from
        )
        manifest = self._write_files(
            rows.to(self.schema), self._folder(commit), arranged_in
        )
        pending_marker = self._markers / f"_{commit.attempt}"
        pending_marker.write_line(
            json.dumps({**self.notes(), **notes, FILES: manifest})
        )
        if self._next_sequence() != commit.sequence:
            raise RuntimeError(
                f"Another job has changed {self.path} while {name} was written"
            )
        pending_marker.rename(self._marker(commit))

    def _write_files(
        self, rows: DataFrame, folder: str, arranged_in: int | None
    ) -> FileManifest:
        """Write data files, rebalancing by stripe unless ``arranged_in`` gives the stripe count."""
        num_stripes = arranged_in or self._stripes_for(rows)
        if num_stripes == 1:
            rows.write.parquet(folder)
        else:
            striped_df = rows.withColumn("stripe", self._stripe(num_stripes))
            clustered_df = (
                striped_df if arranged_in else striped_df.hint("rebalance", "stripe")
            )
            write_partitions(clustered_df, folder, "stripe", format="parquet")
        return FileManifest(Location(self.spark, folder).total_bytes(), num_stripes)

    def _arrangement(self, rows: DataFrame) -> int | None:
        """Return the stripe count, or None if ``rows`` needs a shuffle to avoid small files."""
        num_stripes = self._stripes_for(rows)
        if num_stripes == 1:
            return num_stripes
        task_stripes_df = rows.select(
            F.spark_partition_id(), self._stripe(num_stripes)
        ).toDF("task", "stripe")
        [avg_rows_per_file] = (
            task_stripes_df.groupBy("task", "stripe")
            .count()
            .agg(F.avg("count"))
            .first()
        )
        return num_stripes if (avg_rows_per_file or 0) >= MIN_FILE_ROWS else None

    def _stripes_for(self, rows: DataFrame) -> int:
        if not self.by_key_range:
            return 1
        size_bytes = self._bytes(self._live_commits()[0]) or estimate_size_bytes(
            rows.to(self.schema)
        )
        return min(1 + size_bytes // STRIPE_BYTES, MAX_STRIPES)

    def _read(
        self, commits: Iterable[Commit], keys_df: DataFrame | None = None
    ) -> DataFrame:
        @cache
        def get_matching_partitions(num_stripes: int) -> set[str]:
            stripes_df = keys_df.select(self._stripe(num_stripes)).distinct()
            return {f"stripe={stripe}" for (stripe,) in stripes_df.collect()}

        paths = []
        for commit in commits:
            folder, num_stripes = self._folder(commit), self._files(commit).stripes
            if keys_df is None or num_stripes == 1:
                paths.append(folder)
            else:
                partitions = Location(self.spark, folder).names("stripe=*")
                paths += [
                    f"{folder}/{name}"
                    for name in partitions
                    if name in get_matching_partitions(num_stripes)
                ]
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _stripe(self, num_stripes: int) -> Column:
        return F.pmod(F.shiftright(self.key, KEY_RANGE_BITS), num_stripes)

    def _bytes(self, commits: Iterable[Commit]) -> int:
        return sum(self._files(commit).size for commit in commits)

    def _files(self, commit: Commit) -> FileManifest:
        return FileManifest(*self._content(commit).get(FILES, ()))

    def _content(self, commit: Commit) -> dict[str, Any]:
        if commit not in self._contents:
            self._contents[commit] = json.loads(self._marker(commit).first_line())
        return self._contents[commit]

    def _live_commits(
        self, before: str | None = None
    ) -> tuple[list[Commit], list[Commit]]:
        """Return the live base commits (unique keys) and upsert commits since the last replace."""
        base_commits, upsert_commits = [], []
        for commit in takewhile(lambda commit: commit.name != before, self._commits()):
            if commit.mode == REPLACE:
                base_commits, upsert_commits = [], []
            commit_group = upsert_commits if commit.mode == UPSERT else base_commits
            while (
                commit.folds
                and commit_group
                and commit_group[-1].sequence >= commit.folds
            ):
                commit_group.pop()
            commit_group.append(commit)
        return base_commits, upsert_commits

    def _commits(self) -> list[Commit]:
        # Commit markers are immutable, so only look for those newer than the cached ones.
        while new_commits := self._find_commits(f"{len(self._known):010d}.*"):
            self._known = sorted({*self._known, *new_commits})
        return self._known

    def _find_commits(self, pattern: str) -> list[Commit]:
        return [Commit(*marker.split(".")) for marker in self._markers.names(pattern)]

    def _next_sequence(self) -> str:
        return f"{len(self._commits()):010d}"

    def _marker(self, commit: Commit) -> Location:
        return self._markers / ".".join(filter(None, commit))

    def _folder(self, commit: Commit) -> str:
        return f"{self.path}/batches/{commit.name}.{commit.attempt}"
