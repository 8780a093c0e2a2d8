"""Parquet tables with exactly-once writes of named batches, even across job failures and reruns.

Each write goes to a new subdirectory and becomes visible only once committed. Data is never renamed, overwritten or
deleted, so an interrupted write leaves the previous state readable, including on object stores. Each table supports
only one writer at a time.
"""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from sproutcast.relational.key_filter import key_hash, split_by_keys
from sproutcast.relational.lookups import semi_join
from sproutcast.relational.reshape import union_all
from sproutcast.runtime import files

# Maximum number of live folders in a keyed table. A merge that would exceed it compacts the newest folder, then each
# older one while the bytes selected so far are at least REWRITE_SHARE of that folder's size. This keeps the amortized
# cost of a merge proportional to its batch size.
MAX_LIVE_FOLDERS = 8
REWRITE_SHARE = 0.5

# Up to this delta-to-base size ratio, reads filter on the changed keys instead of shuffling the whole table.
FEW_CHANGES_SHARE = 0.1


@dataclass(frozen=True)
class BatchLog:
    """An append-only table."""

    spark: SparkSession
    path: str

    def folders(self) -> dict[str, str]:
        """Map each committed batch name to its folder, ordered by name."""
        markers = files.glob_paths(self.spark, f"{self.path}/batch-*/_SUCCESS")
        folders = [marker.removesuffix("/_SUCCESS") for marker in markers]
        return {
            unquote(folder.rpartition("/batch-")[2].rpartition("-")[0]): folder
            for folder in folders
        }

    def append(self, name: str, rows: DataFrame) -> None:
        """Append ``rows``, unless a batch with this name is already committed."""
        prefix = f"{self.path}/batch-{quote(name, safe='')}-"
        attempt_id = uuid.uuid4().hex
        if not files.count_glob_matches(
            self.spark, f"{prefix}{'?' * len(attempt_id)}/_SUCCESS"
        ):
            rows.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            ).parquet(prefix + attempt_id)

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read all committed batches. If there are none and ``schema`` is given, return an empty DataFrame."""
        folders = self.folders().values()
        if not folders and schema is None:
            raise FileNotFoundError(f"{self.path} holds no complete batch")
        return self.spark.read.load(list(folders), "parquet", schema)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key.

    ``combine`` reduces rows to at most one per key, such as their sum or their latest version. Its result must not
    depend on how the input is split or ordered. A merge writes only the batch's combined rows, as a delta applied to
    the base snapshot at read time, so a small batch never rewrites a large table. It then commits a versioned
    manifest of the live folders, which avoids listing every folder ever written.

    Reads and compactions always recombine the deltas. If combining takes several scans and removes few rows, disable
    ``combine_changes`` to write deltas as is. The base snapshot is always combined.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    combine_changes: bool = True

    def applied(self) -> list[str]:
        """Return the names of the batches merged so far, oldest first."""
        return [
            self._manifest(version)["batch"] for version in range(self._count_merges())
        ]

    def has_applied(self, name: str) -> bool:
        """Return whether the named batch was merged. Its claim files identify which manifests to check."""
        claim_paths = files.glob_paths(self.spark, f"{self._claims(name)}/*")
        versions = [int(path.rpartition("/")[2]) for path in claim_paths]
        return any(
            self._is_published(version) and self._manifest(version)["batch"] == name
            for version in versions
        )

    def merge(self, name: str, rows: DataFrame) -> None:
        """Upsert ``rows``, unless a batch with this name was already merged."""
        if self.has_applied(name):
            return
        version = self._count_merges()
        live = self._manifest(version - 1)["sizes"] if version else {}
        to_compact = {}
        while (
            len(live) >= MAX_LIVE_FOLDERS
            or live
            and sum(to_compact.values()) >= REWRITE_SHARE * [*live.values()][-1]
        ):
            to_compact.update([live.popitem()])
        if to_compact:
            rows = self._scan(
                self.spark.read, (f"{self.path}/{folder}" for folder in to_compact)
            ).unionByName(rows)
        if self.combine_changes or to_compact or not live:
            rows = self.combine(rows)

        folder = f"batch-{version:09d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/{folder}")
        live[folder] = files.size_in_bytes(self.spark, f"{self.path}/{folder}")
        tmp_manifest_path = f"{self.path}/manifests/_{folder}"
        files.write_json(self.spark, tmp_manifest_path, {"batch": name, "sizes": live})
        files.write_json(self.spark, f"{self._claims(name)}/{version}", None)
        files.rename(self.spark, tmp_manifest_path, self._manifest_path(version))

    def read(self) -> DataFrame:
        """Read the table as of the latest committed merge."""
        (base_folder, base_size), *deltas = self._live_sizes().items()
        base_df = self.spark.read.parquet(base_folder)
        if not deltas:
            return base_df
        delta_df = self._scan(self.spark.read.schema(base_df.schema), dict(deltas))
        if sum(size for _, size in deltas) > FEW_CHANGES_SHARE * base_size:
            return self.combine(base_df.unionByName(delta_df))

        # Recombine only rows whose key may appear in the deltas; the rest pass through unchanged.
        affected_df, unchanged_df = split_by_keys(
            base_df, self.keys, delta_df.select(key_hash(self.keys))
        )
        return unchanged_df.unionByName(self.combine(affected_df.unionByName(delta_df)))

    def rows_like(self, batch: DataFrame) -> DataFrame:
        """Return the current rows whose keys appear in ``batch``, which must have the table's schema.

        Other rows are scanned but not shuffled.
        """
        if not self._is_published(0):
            return batch.limit(0)
        stored_df = self.spark.read.schema(batch.schema).parquet(*self.live_folders())
        return self.combine(semi_join(stored_df, batch.select(*self.keys)))

    def live_folders(self) -> list[str]:
        """Return the base snapshot folder, then its delta folders. Data files in other folders are no longer read."""
        return list(self._live_sizes())

    def _scan(self, reader: DataFrameReader, folders: Iterable[str]) -> DataFrame:
        """Read the given folders into one DataFrame.

        Uncombined batches are scanned separately, so a task sorts no more rows of a hot key than it did at ingestion.
        """
        return (
            reader.parquet(*folders)
            if self.combine_changes
            else union_all(map(reader.parquet, folders))
        )

    def _live_sizes(self) -> dict[str, int]:
        if not (n_merges := self._count_merges()):
            raise FileNotFoundError(f"{self.path} holds no table")
        return {
            f"{self.path}/{folder}": size
            for folder, size in self._manifest(n_merges - 1)["sizes"].items()
        }

    def _count_merges(self) -> int:
        """Count committed merges by exponential search, which relies on manifest versions having no gaps."""
        bound = 1
        while self._is_published(bound - 1):
            bound *= 2
        return bisect_left(
            range(bound),
            True,
            bound // 2,
            key=lambda version: not self._is_published(version),
        )

    def _is_published(self, version: int) -> bool:
        return files.exists(self.spark, self._manifest_path(version))

    def _manifest(self, version: int) -> dict:
        return files.read_json(self.spark, self._manifest_path(version))

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/manifests/{version:09d}.json"

    def _claims(self, name: str) -> str:
        return f"{self.path}/claims/batch-{quote(name, safe='')}"
