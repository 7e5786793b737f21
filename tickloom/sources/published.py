"""Output directories that any reader can load by path, and whose content is replaced in full on each publish.

Nothing is deleted: superseded versions are kept under ``_replaced`` for a retention policy to expire.
"""

from collections.abc import Callable

from pyspark.sql import SparkSession

from tickloom.sources.files import Location, generate_unique_name
from tickloom.sources.journal import REPLACED, Journal, Note

_CURRENT_DIR = "current"


def list_superseded_folders(spark: SparkSession, base_dir: str) -> list[str]:
    """Return the paths of the outputs under ``base_dir`` that later runs have superseded."""
    return [
        f"{base_dir}/{REPLACED}/{name}"
        for name in (Location(spark, base_dir) / REPLACED).names()
    ]


class PublishedFolder:
    """The published output directory ``<base_dir>/current``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self._home = Location(spark, base_dir)
        self._journal = Journal(self._home)
        self.path = (self._home / _CURRENT_DIR).path

    def exists(self) -> bool:
        return (self._home / _CURRENT_DIR).exists()

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a staging path and publish its output. If it raises, nothing changes."""
        with self._home.draft() as staging_dir:
            write_fn(staging_dir.path)
        archive_moves = [
            (_CURRENT_DIR, f"{REPLACED}/{generate_unique_name(_CURRENT_DIR)}")
        ]
        self._journal.update(
            lambda _: Note(
                moves=[
                    *(archive_moves if self.exists() else []),
                    (staging_dir.name, _CURRENT_DIR),
                ]
            )
        )

    def complete(self) -> None:
        """Finish a publish that was committed to the journal before its writer was interrupted."""
        self._journal.settle()
