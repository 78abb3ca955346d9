"""Jobs that ingest the raw CSV deliveries.

If ``folder`` is given, the job writes its typed tables and rejected lines there.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from snapsight.functions.kinematics import play_date
from snapsight.operators.examples import labeled_examples
from snapsight.sources.csv_inference import infer_column_types
from snapsight.sources.deliveries import (
    Deliveries,
    accepted_lines,
    latest_lines,
    rejected_lines,
)
from snapsight.sources.warehouse import load_warehouse
from snapsight.workspace import materialize_as_parquet

logger = logging.getLogger(__name__)


def csv_load_tables(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Load all files into five typed tables and a quarantine, and return line counts per file."""
    warehouse = load_warehouse(Deliveries.open(spark, data_dir), folder)
    return warehouse.ledger().drop("fingerprint", "source")


def tracking_csv_load(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load accepted lines from all weekly tracking files into one typed table with the play date."""
    accepted = _load_accepted_lines(spark, data_dir, "tracking", folder)
    return accepted.select(
        "delivery_id",
        "file_week",
        "line_no",
        "game_id",
        "play_id",
        "player_id",
        "frame_id",
        "frame_time",
        play_date().alias("play_date"),
        "club",
        "play_direction",
        "x",
        "y",
        "s",
        "a",
        "dis",
        "dir",
        "event_name",
    )


def plays_csv_load(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Load the latest accepted record for each play, including its full description."""
    return latest_lines(_load_accepted_lines(spark, data_dir, "plays", folder), "plays")


def player_play_csv_load(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load the latest accepted record per player and play, parsing flags as nullable booleans."""
    return latest_lines(
        _load_accepted_lines(spark, data_dir, "player_play", folder), "player_play"
    )


def csv_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected line with the reason and failing column, so the provider can fix it."""
    return Deliveries.open(spark, data_dir).rejected()


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types, with and without treating ``NA`` as null."""
    return infer_column_types(Deliveries.open(spark, data_dir))


def csv_to_labeled_examples(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Build one labeled example per eligible player and play from the raw CSV files."""
    return labeled_examples(
        load_warehouse(Deliveries.open(spark, data_dir), folder).season()
    )


def _load_accepted_lines(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    """Return a table's accepted lines and log the reject count, saving both to ``folder`` if set."""
    validated = Deliveries.open(spark, data_dir).judge(table)
    validated = materialize_as_parquet(validated, folder and f"{folder}/{table}/judged")
    rejected = rejected_lines(validated)
    logger.info("Set aside %d rejected lines of %s.", rejected.count(), table)
    if folder:
        rejected.write.parquet(f"{folder}/{table}/rejected")
    return accepted_lines(validated, table)
