"""Typed Parquet tables, a quarantine table and an audit ledger, loaded from CSV deliveries."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when
from pyspark.sql.types import LongType, StringType, StructField, StructType

from snapsight.operators.joins import lookup_join
from snapsight.rules import Rules
from snapsight.sources import files
from snapsight.sources.batches import Batch, BatchLog
from snapsight.sources.csv_folder import (
    DEFAULT_DELIVERY_ID,
    DeliveryIdConflictError,
    delivery_id_from_source,
)
from snapsight.sources.deliveries import (
    FILE_KEY,
    LINE_KEY,
    TABLE_KEYS,
    Deliveries,
    latest_lines,
)
from snapsight.sources.schemas import CSV_LINES, SEASON_TABLES
from snapsight.sources.season import Season
from snapsight.workspace import (
    new_scratch_path,
    run_concurrently,
    materialize_as_parquet,
)

logger = logging.getLogger(__name__)

_COUNT_COLUMNS = ("data_lines", "loaded_rows", "rejected_lines")
_LINE_KEY_FIELDS = [CSV_LINES[name] for name in LINE_KEY]
_QUARANTINE_SCHEMA = StructType(
    _LINE_KEY_FIELDS
    + [
        StructField(name, StringType())
        for name in ("reason", "column_name", "line_text")
    ]
)
_LEDGER_SCHEMA = StructType(
    [CSV_LINES[name] for name in FILE_KEY]
    + [StructField(name, LongType()) for name in (*_COUNT_COLUMNS, "fingerprint")]
    + [StructField("source", StringType())]
)
# Batch names for loads that only add files and for loads that also replace existing files.
_ADDITION, _REPLACEMENT = "load", "replacement"


class Warehouse:
    """A directory of tables loaded incrementally from deliveries.

    Each load commits its five tables, quarantine and ledger atomically, so it is safe to rerun
    after an interruption or when new deliveries arrive. Files already in the ledger are skipped if
    unchanged and replaced otherwise. The first plain CSV folder is delivery 0, and subsequent ones
    get an ID derived from their path.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = BatchLog(spark, folder)

    def load(self, deliveries: Deliveries) -> None:
        """Validate new and changed files, loading valid lines and quarantining the rest.

        Raises:
            DeliveryIdConflictError: If a new or changed file uses another source's delivery ID.
        """
        load_type = _ADDITION
        if self.log.batches():
            ledger = materialize_as_parquet(self.ledger())
            deliveries = _resolve_default_delivery_id(deliveries, ledger)
            manifest = materialize_as_parquet(deliveries.manifest())
            version_key = [*FILE_KEY, "fingerprint"]
            pending_files = manifest.join(ledger, version_key, "left_anti")
            if pending_files.isEmpty():
                logger.info("%s holds all of these files already.", self.log.folder)
                return
            _check_delivery_id_conflicts(pending_files, ledger)
            if not pending_files.join(ledger, list(FILE_KEY), "left_semi").isEmpty():
                load_type = _REPLACEMENT
            unchanged_files = manifest.join(ledger, version_key, "left_semi").select(
                *FILE_KEY
            )
            deliveries = replace(
                deliveries, skipped_files=materialize_as_parquet(unchanged_files)
            )

        with self.log.commit(load_type) as batch:

            def write_table(table_name: str) -> None:
                audit_columns = {
                    "load_no": lit(batch.number),
                    "accepted": col("reason").isNull(),
                }
                validated = deliveries.judge(table_name).withColumns(audit_columns)
                validated.write.partitionBy("accepted").parquet(
                    f"{batch.folder}/{table_name}"
                )

            run_concurrently(
                self.spark, write_table, SEASON_TABLES, parallelism=len(SEASON_TABLES)
            )
            self._account(deliveries, batch).write.parquet(f"{batch.folder}/ledger")
        logger.info(
            "Wrote typed tables, rejected lines and a ledger to %s.", batch.folder
        )

    def table(self, name: str) -> DataFrame:
        """Return a table's accepted, typed rows with their delivery, file and line number."""
        schema = StructType(_LINE_KEY_FIELDS + SEASON_TABLES[name].fields)
        return self._current(schema, f"{name}/accepted=true")

    def quarantine(self) -> DataFrame:
        """The rejected lines of all tables, unchanged, with reason and column at fault."""
        return self._current(_QUARANTINE_SCHEMA, "*/accepted=false")

    def ledger(self) -> DataFrame:
        """Per file: its data, accepted and rejected lines, its ``fingerprint`` and ``source``."""
        return self._current(_LEDGER_SCHEMA, "ledger")

    def season(self, rules: Rules | None = None) -> Season:
        """Return all loaded data as one season. Tracking rows are not deduplicated."""

        def read_table(name: str) -> DataFrame:
            df = (
                latest_lines(self.table(name), name)
                if name in TABLE_KEYS
                else self.table(name)
            )
            return df.select(*SEASON_TABLES[name].names)

        return Season(read_table, rules)

    def _account(self, deliveries: Deliveries, batch: Batch) -> DataFrame:
        """Build per-file ledger entries from the written output, so counts match stored rows."""
        written = self.log.read(
            _QUARANTINE_SCHEMA, files.glob(self.spark, f"{batch.folder}/*/accepted=*")
        )
        counts = written.groupBy(*FILE_KEY).agg(
            count("*").alias("data_lines"),
            count_if(col("reason").isNull()).alias("loaded_rows"),
            count("reason").alias("rejected_lines"),
        )
        loaded_files = deliveries.manifest().join(
            deliveries.headers(*SEASON_TABLES), list(FILE_KEY)
        )
        ledger = loaded_files.join(counts, list(FILE_KEY), "left").fillna(0)
        return ledger.select(*_LEDGER_SCHEMA.names, lit(batch.number).alias("load_no"))

    def _current(self, schema: StructType, pattern: str) -> DataFrame:
        """Read the stored rows, excluding file versions superseded by a later load."""
        loads = self.log.batches()
        df = self._read(loads, schema, pattern)
        if any(load.name == _REPLACEMENT for load in loads):
            latest_load = (
                F.max("load_no").over(Window.partitionBy(*FILE_KEY)).alias("latest")
            )
            versions = self._read(loads, _LEDGER_SCHEMA, "ledger").select(
                *FILE_KEY, "load_no", latest_load
            )
            superseded = versions.filter(col("load_no") < col("latest"))
            df = lookup_join(df, superseded, [*FILE_KEY, "load_no"], "left_anti")
        return df.select(*schema.names)

    def _read(self, loads: list[Batch], schema: StructType, pattern: str) -> DataFrame:
        paths_per_load = (
            files.glob(self.spark, f"{load.folder}/{pattern}") for load in loads
        )
        read_schema = StructType(list(schema)).add("load_no", "integer")
        return self.log.read(
            read_schema, [path for paths in paths_per_load for path in paths]
        )


def load_warehouse(deliveries: Deliveries, folder: str = "") -> Warehouse:
    """Load deliveries into the warehouse in ``folder``, or into a new one inside the shared folder.

    Parsing CSV is far more expensive than reading Parquet, so this benefits any job that reads the
    frames more than once. It also retains rejected lines for inspection.
    """
    spark = deliveries.lines.sparkSession
    warehouse = Warehouse(spark, folder or new_scratch_path(spark, "warehouse"))
    warehouse.load(deliveries)
    return warehouse


def _resolve_default_delivery_id(
    deliveries: Deliveries, ledger: DataFrame
) -> Deliveries:
    """Derive a plain CSV folder's ID from its path if another source already uses delivery 0."""
    has_default_id = col("delivery_id") == DEFAULT_DELIVERY_ID
    existing = ledger.filter(has_default_id).first()
    if existing is None or "source" not in deliveries.lines.columns:
        return deliveries
    derived_id = when(
        has_default_id & (col("source") != existing.source), delivery_id_from_source()
    )
    lines = deliveries.lines.withColumn(
        "delivery_id", coalesce(derived_id, "delivery_id")
    )
    return replace(deliveries, lines=lines)


def _check_delivery_id_conflicts(pending_files: DataFrame, ledger: DataFrame) -> None:
    owners = ledger.select("delivery_id", col("source").alias("owner")).distinct()
    conflict = (
        pending_files.join(owners, "delivery_id")
        .filter(col("source") != col("owner"))
        .first()
    )
    if conflict:
        raise DeliveryIdConflictError(
            f"Delivery {conflict.delivery_id} was loaded from {conflict.owner}, but {conflict.source} has "
            f"a {conflict.file_name} of its own. Give that delivery another number, or put a repaired "
            "file in the old place."
        )
