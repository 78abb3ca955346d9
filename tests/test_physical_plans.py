"""Tests for the physical plan properties that jobs need to scale to very large data."""

import re

import pytest

from snapsight.plans import features, statistics
from snapsight.sources.deliveries import Deliveries
from tests.helpers import physical_plan
from tests.samples import HANDCRAFTED_TABLES, frame, write_tables


@pytest.fixture(autouse=True)
def unabridged_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "10000")
    set_conf("spark.sql.debug.maxToStringFields", "1000")


def tracking_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "tracking.parquet" in line
    ]


def columns_read(scan: str) -> set[str]:
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


def test_features_scan_frames_and_snaps_once_each(spark, tiny_dir):
    plan = physical_plan(features.labeled_examples(spark, tiny_dir))
    frame_scan, snap_scan = tracking_scans(plan)
    assert not columns_read(frame_scan) & {"event_name", "play_direction"}
    assert columns_read(snap_scan) == {
        "game_id",
        "play_id",
        "frame_id",
        "frame_time",
        "event_name",
    }
    assert "In(event_name" in snap_scan
    assert not re.search("Window|Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_frames_are_partially_aggregated_before_shuffle(spark, tiny_dir):
    plan = physical_plan(features.presnap_features(spark, tiny_dir))
    downstream_plan = plan[: plan.index(tracking_scans(plan)[0])]
    assert downstream_plan.count("Exchange") == 1
    assert "partial_avg" in downstream_plan.partition("Exchange")[2]


def test_unused_measure_columns_are_pruned(spark, tiny_dir):
    frame_scan, _ = tracking_scans(
        physical_plan(statistics.got_ball_rates(spark, tiny_dir))
    )
    assert not columns_read(frame_scan) & {"x", "y", "s", "a", "dis", "dir"}


def test_features_do_not_read_outcome_column(spark, tiny_dir):
    assert "had_rush_attempt" not in physical_plan(
        features.presnap_features(spark, tiny_dir)
    )


def test_skewed_track_uses_single_salted_sort_merge_join(
    spark, tmp_path, like_large_data
):
    tables = {
        **HANDCRAFTED_TABLES,
        "tracking": HANDCRAFTED_TABLES["tracking"] + [frame(10, 2, 1)] * 100,
    }
    plan = physical_plan(
        features.offense_presnap_frames(spark, write_tables(tmp_path, tables))
    )
    broadcast_keys = re.findall(r"BroadcastHashJoin \[([a-z_]+)#", plan)
    assert set(broadcast_keys) == {"_key_hash"}
    assert [
        "_piece" in line for line in plan.splitlines() if "SortMergeJoin" in line
    ] == [True]


def test_feature_preview_avoids_global_sort(spark, tiny_dir):
    assert "TakeOrderedAndProject" in physical_plan(
        features.feature_preview(spark, tiny_dir)
    )


def test_csv_lines_are_parsed_once(spark, tiny_dir):
    plan = physical_plan(Deliveries.open(spark, tiny_dir).accepted("tracking"))
    lines_plan, headers_plan = plan.split("BroadcastExchange")
    assert (
        lines_plan.count("regexp_extract_all")
        == headers_plan.count("regexp_extract_all")
        == 1
    )
    assert "In(file_name" in lines_plan and "Python" not in plan
