"""Maintain the live raw table by compacting small files and archiving old rows.

The loader and streaming readers may run concurrently. Replacements for the table's segments
(``pieces``) are staged, validated against the originals and swapped in atomically. The original
batch labels are retained, so no batch can be appended twice. An interrupted run is completed by
the table's next writer, and a run that conflicts with another rewrite retries from the new state.
"""

import logging
import re
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.frames import LONG_WINDOW_ROWS
from tickloom.operators.quotes import QUOTE_ORDER, with_event_time
from tickloom.operators.skew import attach
from tickloom.plans.checks import fingerprint, require_equal
from tickloom.schemas import RAW_COLUMNS
from tickloom.sources.appends import ParquetTable
from tickloom.sources.files import OwnFolder, save
from tickloom.sources.pieces import PREFIX, REWRITTEN, RivalRewrite
from tickloom.sources.scratch import materialize, scratch_scope
from tickloom.sources.tables import retry_on_rewrite

log = logging.getLogger(__name__)

_FOLD = "fold"
# Break ties in ``QUOTE_ORDER`` by file and row index.
_PLACE = (*QUOTE_ORDER, "file_id", "row")


def fold_flushes(live_table: ParquetTable) -> int:
    """Compact the segments added since the last compaction into one with large files; return the number merged.

    The old files are moved to ``<live_table>/_replaced``, where a lifecycle policy can expire them.
    """
    return retry_on_rewrite(live_table, lambda: _compact_small_files(live_table))


def make_compaction_callback(
    live_table: ParquetTable, min_flushes: int
) -> Callable[[], None]:
    """Return a callback that compacts the table once ``min_flushes`` flushes have been committed since its last rewrite.

    A running job can call it often: the count comes from the journal, so it needs no file listing and survives restarts.
    """
    if min_flushes < 2:
        raise ValueError("folding takes at least two flushes")
    last_attempt = 0

    def compact_if_due() -> None:
        nonlocal last_attempt
        if (commit_no := live_table.pieces.journal.last().number) - max(
            last_attempt, live_table.pieces.last_rewrite()
        ) >= min_flushes:
            last_attempt = commit_no
            fold_flushes(live_table)

    return compact_if_due


def _compact_small_files(live_table: ParquetTable) -> int:
    snapshot = live_table.pieces.snapshot()
    if (
        len(
            uncompacted := [
                name
                for name in snapshot.names
                if not name.startswith(f"{PREFIX}{REWRITTEN}-{_FOLD}")
            ]
        )
        < 2
    ):
        return 0
    rows = _read(live_table, uncompacted)
    with live_table.pieces.home.draft() as draft:
        save(rows.hint("rebalance"), draft.path)
        require_equal(
            "folded rows",
            fingerprint(rows),
            fingerprint(live_table.read_paths([f"{draft.path}/part-*"])),
        )
    with _discard_draft_on_conflict(draft):
        live_table.pieces.rewrite(snapshot, uncompacted, _FOLD, draft)
    log.info("folded %d pieces of %s", len(uncompacted), live_table.path)
    return len(uncompacted)


def archive_raw_history(
    live_table: ParquetTable, archive: ParquetTable, cutoff: datetime
) -> int:
    """Archive rows that predate ``cutoff`` or have no parseable timestamp; return the number moved.

    Each symbol's last 19 such rows are retained, so later moving averages do not depend on the archive.
    Only segments with rows to archive are rewritten. Their old files are moved to
    ``<archive>/_replaced``, where a lifecycle policy can expire them. Both tables must share a file system.
    """
    return retry_on_rewrite(live_table, lambda: _archive(live_table, archive, cutoff))


def _archive(live_table: ParquetTable, archive: ParquetTable, cutoff: datetime) -> int:
    snapshot = live_table.pieces.snapshot()
    table_dir = live_table.pieces.home
    if not snapshot.names:
        return 0
    with scratch_scope(), archive.pieces.home.draft() as draft:
        flagged = _with_is_old(_read(live_table, snapshot.names), cutoff)
        boundaries = materialize(_find_retention_boundaries(flagged))
        segment = F.get(
            F.split("file", "/+"), len(re.split("/+", table_dir.qualified()))
        )
        segment_counts = (
            _with_is_moved(flagged, boundaries)
            .where("is_moved")
            .groupBy("file")
            .count()
            .groupBy(segment)
            .sum("count")
        )
        if not (
            archive_counts := {
                unquote(name): count for name, count in segment_counts.collect()
            }
        ):
            return 0
        rows = _read(live_table, archive_counts)
        save(
            _with_is_moved(_with_is_old(rows, cutoff), boundaries).select(
                *RAW_COLUMNS, "is_moved"
            ),
            draft.path,
            partitionBy="is_moved",
        )
        retained_dir, archived_dir = (
            draft / f"is_moved={value}" for value in ("false", "true")
        )
        retained_dir.make_folder()
        require_equal(
            "live plus archived",
            fingerprint(rows),
            fingerprint(live_table.read_paths([retained_dir.path, archived_dir.path])),
        )
        # If cross-table renames are unsupported, fail before recording a rewrite intent that all writers must complete.
        (draft / "trial").make_folder()
        (draft / "trial").move_to(probe_dir := table_dir.new_folder("_draft"))
        probe_dir.remove()
    with _discard_draft_on_conflict(draft):
        live_table.pieces.rewrite(
            snapshot,
            sorted(archive_counts),
            "archive",
            retained_dir,
            (archived_dir, archive.pieces.home),
        )
    draft.remove()
    log.info(
        "moved %d rows of %d pieces to %s",
        sum(archive_counts.values()),
        len(archive_counts),
        archive.path,
    )
    return sum(archive_counts.values())


@contextmanager
def _discard_draft_on_conflict(draft: OwnFolder) -> Iterator[None]:
    """Delete the draft on a rewrite conflict. Keep it on other failures, as a rewrite intent may already reference it."""
    try:
        yield
    except RivalRewrite:
        draft.remove()
        raise


def _read(table: ParquetTable, names: Iterable[str]) -> DataFrame:
    return table.read_paths([f"{table.path}/{name}" for name in names])


def _with_is_old(rows: DataFrame, cutoff: datetime) -> DataFrame:
    file_path = F.col("_metadata.file_path")
    with_metadata = rows.withColumns(
        {
            "file": file_path,
            "file_id": F.xxhash64(file_path),
            "row": F.col("_metadata.row_index"),
        }
    )
    return with_event_time(with_metadata).withColumn(
        "is_old", ~(F.col("event_time") >= cutoff).eqNullSafe(True)
    )


def _find_retention_boundaries(df: DataFrame) -> DataFrame:
    """Return the sort key of each symbol's 19th most recent old row, if any. Earlier rows are archived."""
    # Each task emits only its local top N rows per symbol before the shuffle, so hot symbols cause no skew.
    recency_rank = F.row_number().over(
        Window.partitionBy("symbol").orderBy(*map(F.desc, _PLACE))
    )
    boundary_rows = (
        df.where("is_old")
        .withColumn("from_end", recency_rank)
        .where(F.col("from_end") == LONG_WINDOW_ROWS - 1)
    )
    return boundary_rows.select("symbol", F.struct(*_PLACE).alias("first_needed"))


def _with_is_moved(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    joined = attach(df, boundaries, ["symbol"], "left", stored=True)
    return joined.withColumn(
        "is_moved", (F.struct(*_PLACE) < F.col("first_needed")).eqNullSafe(True)
    )
