"""Ingest field uploads and incrementally update the stored history and its rate table.

All jobs are idempotent and can be safely rerun after an interruption.
"""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sproutcast.operators.history import (
    ENTITY_KEY,
    aggregate_entity_counts,
    rates_from_counts,
)
from sproutcast.relational.fingerprints import fingerprint
from sproutcast.relational.lookups import LookupTable, join_lookups
from sproutcast.relational.versions import add_up, latest
from sproutcast.runtime.concurrency import run_concurrently
from sproutcast.runtime.scratch import stage
from sproutcast.schema import ID, ORIGIN, SESSION_SCHEMA, UPDATED_AT
from sproutcast.sources import uploads
from sproutcast.sources.stored import BatchLog, KeyedTable
from sproutcast.sources.tables import is_csv, read_input
from sproutcast.sources.uploads import LINE_KEY

_INITIAL_BATCH = "initial"


def read_uploads(spark: SparkSession, source: str) -> DataFrame:
    """Read raw upload lines from a folder of CSV files or from a table of such lines."""
    return (
        uploads.read_lines(spark, source)
        if is_csv(spark, source)
        else read_input(spark, source)
    )


def _parse_batch(lines: DataFrame) -> tuple[str, DataFrame]:
    """Return a batch id and the parsed, staged lines. The id fingerprints the distinct lines to detect reruns."""
    tasks = [
        partial(
            fingerprint,
            lines.select(*LINE_KEY, "line_text", "uploaded_at"),
            distinct=True,
        ),
        lambda: stage(uploads.parse_lines(lines), "uploads"),
    ]
    batch_id, parsed = run_concurrently(lines.sparkSession, tasks)
    return batch_id, parsed


@dataclass(frozen=True)
class _UploadLineTables:
    """Tables keyed by file name and line number. A newer upload of a complete file replaces all of its lines."""

    spark: SparkSession
    folder: str

    def merge(
        self, batch_id: str, lines: DataFrame, tables: Mapping[str, DataFrame]
    ) -> None:
        """Upsert each table's rows. File upload times are recorded last, because they hide older lines from reads."""
        run_concurrently(
            self.spark,
            [
                partial(self._table(name).merge, batch_id, df)
                for name, df in tables.items()
            ],
        )
        file_stats = lines.groupBy("file_name").agg(
            F.min("uploaded_at").alias("sent_at"), F.min("line_no").alias("first")
        )
        self._files.merge(
            batch_id,
            file_stats.selectExpr(
                "file_name", "if(first = 1, sent_at, NULL) AS sent_at"
            ),
        )

    def read(self, table_name: str) -> DataFrame:
        sent_at_lookup = LookupTable.build(self._files.read()).lookup(
            {"file_name": F.col("file_name")}, {"sent_at": "sent_at"}
        )
        lines = join_lookups(
            self._table(table_name).read(), [sent_at_lookup], spread_by=["line_no"]
        )
        return lines.where("coalesce(uploaded_at >= sent_at, true)").drop("sent_at")

    def _table(self, table_name: str) -> KeyedTable:
        deduplicate = partial(latest, keys=LINE_KEY, precedence=["uploaded_at"])
        return KeyedTable(
            self.spark, f"{self.folder}/{table_name}", LINE_KEY, deduplicate
        )

    @property
    def _files(self) -> KeyedTable:
        keep_max_sent_at = partial(add_up, keys=["file_name"], maxima=["sent_at"])
        return KeyedTable(
            self.spark, f"{self.folder}/files", ["file_name"], keep_max_sent_at
        )


@dataclass(frozen=True)
class UploadStore:
    """Store for the typed sessions and quarantined lines of each file's latest upload."""

    spark: SparkSession
    folder: str

    def load(self, lines: DataFrame) -> None:
        batch_id, parsed = _parse_batch(lines)
        self._lines.merge(
            batch_id,
            lines,
            {
                "sessions": uploads.get_valid_sessions(parsed),
                "quarantine": uploads.get_rejected_lines(parsed),
            },
        )

    def sessions(self) -> DataFrame:
        return self._lines.read("sessions")

    def quarantine(self) -> DataFrame:
        return self._lines.read("quarantine")

    @property
    def _lines(self) -> _UploadLineTables:
        return _UploadLineTables(self.spark, self.folder)


@dataclass(frozen=True)
class HistoryStore:
    """Session history deduplicated by id, keeping the most recently updated row in full.

    On timestamp ties, uploads take precedence over stored rows. Ties between uploads go to the greater file name,
    then the greater line number. The result is therefore independent of merge order.
    """

    spark: SparkSession
    folder: str

    def start_from(self, history: DataFrame) -> None:
        """Initialise the store from existing history, storing rows with a null id separately. Later calls are no-ops."""
        null_line_key = {
            "file_name": F.lit(None).cast("string"),
            "line_no": F.lit(None).cast("bigint"),
        }
        sessions = history.select(
            *(F.col(field.name).cast(field.dataType) for field in SESSION_SCHEMA)
        )
        writes = [
            partial(
                self._history.merge,
                _INITIAL_BATCH,
                sessions.where(F.col(ID).isNotNull()).withColumns(null_line_key),
            ),
            partial(
                self._without_id.append,
                _INITIAL_BATCH,
                sessions.where(F.col(ID).isNull()),
            ),
        ]
        run_concurrently(self.spark, writes)

    def merge_uploads(self, lines: DataFrame) -> None:
        """Upsert uploaded sessions by id. Invalid lines and lines without an id are quarantined."""
        batch_id, parsed = _parse_batch(lines)
        parsed = parsed.withColumn(
            "reason", F.coalesce("reason", F.when(F.col(ID).isNull(), "no_id"))
        )
        updates = uploads.get_valid_sessions(parsed).withColumnRenamed(
            "uploaded_at", UPDATED_AT
        )
        writes = [
            partial(
                self._history.merge,
                batch_id,
                updates.select(*SESSION_SCHEMA.names, *LINE_KEY),
            ),
            partial(
                self._lines.merge,
                batch_id,
                lines,
                {"quarantine": uploads.get_rejected_lines(parsed)},
            ),
        ]
        run_concurrently(self.spark, writes)

    def sessions(self) -> DataFrame:
        """Return the current history. ``origin`` is ``stored`` for rows from the initial load, otherwise ``upload``."""
        origin = F.when(F.col("file_name").isNull(), "stored").otherwise("upload")
        return self._history.read().select(*SESSION_SCHEMA.names, origin.alias(ORIGIN))

    def quarantined_lines(self) -> DataFrame:
        return self._lines.read("quarantine")

    def sessions_without_id(self) -> DataFrame:
        return self._without_id.read()

    @property
    def _history(self) -> KeyedTable:
        deduplicate = partial(latest, keys=[ID], precedence=[UPDATED_AT, *LINE_KEY])
        return KeyedTable(self.spark, f"{self.folder}/sessions", [ID], deduplicate)

    @property
    def _lines(self) -> _UploadLineTables:
        return _UploadLineTables(self.spark, self.folder)

    @property
    def _without_id(self) -> BatchLog:
        return BatchLog(self.spark, f"{self.folder}/without_id")


@dataclass(frozen=True)
class RateStore:
    """Farmer, trainer and group adoption rates, stored as counts so that updates never rescan old sessions."""

    spark: SparkSession
    folder: str

    def merge(self, batches: Mapping[str, DataFrame]) -> None:
        """Merge batches of labelled sessions, keyed by batch id, skipping any that were already applied."""
        for batch_id, sessions in batches.items():
            self._tallies.merge(batch_id, aggregate_entity_counts(sessions))

    def applied(self) -> list[str]:
        return self._tallies.applied()

    def rates(self) -> DataFrame:
        return self._tallies.read().select(
            *ENTITY_KEY, "prior_count", *rates_from_counts()
        )

    @property
    def _tallies(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.folder, ENTITY_KEY, partial(add_up, keys=ENTITY_KEY)
        )


def batches_by_upload_time(
    sessions: DataFrame, num_batches: int = 2
) -> dict[str, DataFrame]:
    """Split a static table into named batches over equal upload time ranges, so that a backfill can resume."""
    epoch_seconds = F.unix_seconds(UPDATED_AT)
    min_ts, max_ts = (
        sessions.agg(F.min(epoch_seconds), F.max(epoch_seconds)).fillna(0).first()
    )
    bounds = [
        min_ts + (max_ts + 1 - min_ts) * i // num_batches
        for i in range(num_batches + 1)
    ]
    epoch_seconds = F.coalesce(epoch_seconds, F.lit(min_ts))
    return {
        f"uploaded_{start}_{end}": sessions.where(epoch_seconds.between(start, end - 1))
        for start, end in pairwise(bounds)
    }


def run_ingest(spark: SparkSession, uploaded: str, output: str) -> DataFrame:
    """Load uploaded session files into a typed table, quarantining invalid lines. A rerun adds no duplicates."""
    store = UploadStore(spark, output)
    store.load(read_uploads(spark, uploaded))
    return store.sessions()


def run_history_upsert(
    spark: SparkSession, history: str, uploaded: str, output: str
) -> DataFrame:
    """Upsert uploaded sessions into the history store, initialising it from ``history`` on the first run."""
    store = HistoryStore(spark, output)
    store.start_from(read_input(spark, history))
    store.merge_uploads(read_uploads(spark, uploaded))
    return store.sessions()


def run_rates_merge(spark: SparkSession, batches: list[str], output: str) -> DataFrame:
    """Merge batches of labelled sessions into the stored rate table.

    Batches are identified by path. Raises ``ValueError`` if the content of an already merged path has changed,
    because the earlier merge cannot be rolled back.
    """
    store = RateStore(spark, output)
    applied_hashes = dict(batch_id.partition("-")[::2] for batch_id in store.applied())
    for path in batches:
        sessions = read_input(spark, path)
        path_hash = hashlib.sha256(path.rstrip("/").encode()).hexdigest()[:32]
        content_hash = fingerprint(sessions)
        if applied_hashes.get(path_hash, content_hash) != content_hash:
            raise ValueError(
                f"{path} has changed since it was merged; offer its new sessions under another path"
            )
        store.merge({f"{path_hash}-{content_hash}": sessions})
    return store.rates()
