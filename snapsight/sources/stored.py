"""Parquet tables to which each named batch is applied exactly once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, row_number
from pyspark.sql.types import StructType

from snapsight.sources.batches import Batch, BatchLog
from snapsight.sources.bucketed import BucketedFolder, get_or_init_bucket_count

_COMPACTED = "compacted"


class _CompactingTable:
    """A table with tiered compaction, which limits the number of directories a read scans.

    Whenever ``TIER_BATCHES`` batches of one tier are live, they are compacted into one batch of the
    next, sorted by ``order``. A row is rewritten once per tier: five times in a million batches.
    """

    TIER_BATCHES = 16

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, order: Sequence[str]
    ):
        self.log = BatchLog(spark, folder)
        self.schema = schema
        self._order = order

    def has(self, batch_name: str) -> bool:
        """Return whether the named batch has been committed."""
        return self.log.find(batch_name) is not None

    def merged(self) -> list[str]:
        """Return the names of all committed batches, excluding compactions, oldest first."""
        return [
            batch.name
            for batch in self.log.batches()
            if _tier_and_first_batch(batch)[0] == 0
        ]

    def live(self, before: int | None = None) -> list[Batch]:
        """Return the batches not superseded by compaction, newest first.

        If ``before`` is given, only batches with a lower number are considered.
        """
        live_batches = []
        remaining = self.log.newest_first(before)
        while batch := next(remaining, None):
            live_batches.append(batch)
            tier, first_number = _tier_and_first_batch(batch)
            remaining = (
                self.log.newest_first(before=first_number) if tier else remaining
            )
        return live_batches

    def _compact_full_tiers(
        self, read_batches: Callable[[list[Batch]], DataFrame]
    ) -> None:
        tier = 0
        while (
            len(
                to_compact := [
                    b for b in self.live() if _tier_and_first_batch(b)[0] <= tier
                ]
            )
            >= self.TIER_BATCHES
        ):
            tier += 1
            with self.log.commit(
                f"{_COMPACTED}-{tier}-{_tier_and_first_batch(to_compact[-1])[1]}"
            ) as batch:
                read_batches(to_compact).orderBy(*self._order).write.parquet(
                    batch.folder
                )


class AppendTable(_CompactingTable):
    """An append-only table. Compaction sorts by ``order``, which defaults to all columns."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        order: Sequence[str] = (),
    ):
        super().__init__(spark, folder, schema, order or schema.names)

    def append(self, batch_name: str, df: DataFrame) -> None:
        """Append ``df`` unless the named batch is already committed."""
        if not self.has(batch_name):
            with self.log.commit(batch_name) as batch:
                df.select(*self.schema.names).write.parquet(batch.folder)
            self._compact_full_tiers(self._rows_of)

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Return all committed rows, or only those of the named batch."""
        return self._rows_of(
            self.live() if batch_name is None else [self.log.find(batch_name)]
        )

    def read_before(self, batch_name: str) -> DataFrame:
        """Return a snapshot of the table just before the named batch was committed."""
        return self._rows_of(self.live(before=self.log.find(batch_name).number))

    def _rows_of(self, batches: list[Batch]) -> DataFrame:
        return self.log.read(self.schema, [batch.folder for batch in batches])


class KeyedTable(_CompactingTable):
    """A merge-on-read table with one row per key, supporting batched upserts and deletes.

    Each batch stores only its changed rows, and reads keep the latest version of each key. Null is
    a valid key value.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType, keys: Sequence[str]
    ):
        super().__init__(spark, folder, schema, keys)
        self.keys = keys

    def merge(
        self, batch_name: str, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` (one row per key) unless the named batch is already committed.

        ``replacing`` holds the keys being superseded; those without a row in ``df`` are deleted.
        """
        if self.has(batch_name):
            return
        changes = df.select(*self.schema.names, lit(False).alias("_deleted"))
        if replacing is not None:
            tombstones = replacing.select(*self.keys, lit(True).alias("_deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        with self.log.commit(batch_name) as batch:
            changes.withColumn("_batch", lit(batch.number)).write.parquet(batch.folder)
        self._compact_full_tiers(self._newest_versions)

    def read(self, among: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        ``among`` filters a DataFrame to a subset of keys. It is applied before deduplication to
        avoid shuffling the rest of the table.
        """
        versions = self._newest_versions(self.live(), among)
        return versions.filter(~col("_deleted")).select(*self.schema.names)

    def changes(self, batch_name: str) -> tuple[DataFrame, DataFrame]:
        """Return the named batch's upserted rows and replaced keys, reading only that batch."""
        versions = self._versions([self.log.find(batch_name)])
        is_deleted = col("_deleted")
        upserts = versions.filter(~is_deleted).select(*self.schema.names)
        return upserts, versions.filter(is_deleted).select(*self.keys)

    def _versions(self, batches: list[Batch]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add("_deleted", "boolean")
            .add("_batch", "integer")
        )
        return self.log.read(schema, [batch.folder for batch in batches])

    def _newest_versions(
        self, batches: list[Batch], among: Callable | None = None
    ) -> DataFrame:
        versions = self._versions(batches)
        if batches and among is not None:
            versions = among(versions)
        if len(batches) <= 1:
            return versions
        # Within a batch, an upsert takes precedence over a tombstone for the same key.
        newest_first = Window.partitionBy(*self.keys).orderBy(
            desc("_batch"), "_deleted"
        )
        ranked = versions.withColumn("_rank", row_number().over(newest_first))
        return ranked.filter(col("_rank") == 1).drop("_rank")


class CombiningTable:
    """A table with one row per key, aggregated by an order-independent ``combine`` function.

    All batches are bucketed identically by key. A merge shuffles the incoming rows once without
    reading existing data, and a read aggregates each bucket without a shuffle. Reads scan one
    directory per batch, so this table suits a small number of large batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        self.log = BatchLog(spark, folder)
        self.schema = schema
        self.keys = keys
        self._combine = combine

    def merged(self) -> list[str]:
        """Return the names of all committed batches, oldest first."""
        return [batch.name for batch in self.log.batches()]

    def merge(self, batch_name: str, df: DataFrame) -> None:
        """Merge ``df`` (duplicate keys allowed) unless the named batch is already committed."""
        if self.log.find(batch_name) is None:
            with self.log.commit(batch_name) as batch:
                target = self._bucketed(batch.folder)
                repartitioned = df.select(*self.schema.names).repartition(
                    target.buckets, *self.keys
                )
                target.append(self._combined(repartitioned))

    def read(self) -> DataFrame:
        """Return one row per key, aggregated across all batches."""
        dir_names = [batch.folder.rpartition("/")[2] for batch in self.log.batches()]
        if not dir_names:
            return self.log.read(self.schema, [])
        return self._combined(
            self._bucketed(f"{self.log.folder}/{{{','.join(dir_names)}}}").read()
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return self._combine(df).select(*self.schema.names)

    def _bucketed(self, path: str) -> BucketedFolder:
        num_buckets = get_or_init_bucket_count(self.log.spark, self.log.folder)
        return BucketedFolder(
            self.log.spark, path, self.schema.toDDL(), self.keys, num_buckets
        )


def _tier_and_first_batch(batch: Batch) -> tuple[int, int]:
    """Return the batch's compaction tier and the number of the oldest batch it covers."""
    prefix, *numbers = batch.name.split("-")
    return tuple(map(int, numbers)) if prefix == _COMPACTED else (0, batch.number)
