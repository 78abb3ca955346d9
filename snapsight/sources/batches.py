"""Append-only batch storage with a commit log for resuming interrupted runs.

Each batch is written to a new subfolder and becomes visible once ``_commits`` contains a marker of
the same name. An interrupted run leaves at most an uncommitted folder, which readers ignore. Nothing
is overwritten or deleted, so concurrent reads are safe. Each folder supports one writer at a time.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapsight.sources import files
from snapsight.sources.literals import create_small_dataframe

# Commit markers are paged into two levels of numbered folders of this size to keep listings small.
PAGE_SIZE = 200


class Batch(NamedTuple):
    """The sequence number, name and folder path of a committed batch."""

    number: int
    name: str
    folder: str


class BatchLog:
    """Commit log for the batches in one folder. Only :meth:`batches` reads the full history."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def batches(self) -> list[Batch]:
        """Return all committed batches, oldest first."""
        return sorted(self.newest_first())

    def newest_first(self, before: int | None = None) -> Iterator[Batch]:
        """Lazily yield committed batches, newest first, numbered below ``before`` if given."""
        last_page = self._last_page() if before is None else (before - 1) // PAGE_SIZE
        for page in range(last_page, -1, -1):
            page_batches = sorted(
                map(self._batch, self._list(self._page_folder(page))), reverse=True
            )
            yield from (
                batch
                for batch in page_batches
                if before is None or batch.number < before
            )

    def find(self, name: str) -> Batch | None:
        """Return a committed batch with the given name, or ``None`` if there is none."""
        for label in self._list(f"_attempts/{name}"):
            if files.exists(self.spark, self._marker(label)):
                return self._batch(label)
        return None

    @contextmanager
    def commit(self, name: str) -> Iterator[Batch]:
        """Yield a new batch to write to, and commit it if the block exits without an exception."""
        number = next((batch.number + 1 for batch in self.newest_first()), 0)
        label = f"{number:06d}-{uuid.uuid4().hex[:8]}-{name}"
        yield self._batch(label)
        files.touch(self.spark, f"{self.folder}/_attempts/{name}/{label}")
        files.touch(self.spark, self._marker(label))

    def read(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        """Read Parquet folders into one DataFrame, which is empty if no paths are given."""
        if not paths:
            return create_small_dataframe(self.spark, [], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _batch(self, label: str) -> Batch:
        number, _, name = label.split("-", 2)
        return Batch(int(number), name, f"{self.folder}/{label}")

    def _marker(self, label: str) -> str:
        return f"{self.folder}/{self._page_folder(self._batch(label).number // PAGE_SIZE)}/{label}"

    def _last_page(self) -> int:
        page_group = max(map(int, self._list("_commits")), default=0)
        return page_group * PAGE_SIZE + max(
            map(int, self._list(f"_commits/{page_group}")), default=0
        )

    def _list(self, subfolder: str) -> list[str]:
        paths = files.glob(self.spark, f"{self.folder}/{subfolder}/*")
        return [path.rpartition("/")[2] for path in paths]

    @staticmethod
    def _page_folder(page: int) -> str:
        return f"_commits/{page // PAGE_SIZE}/{page % PAGE_SIZE}"
