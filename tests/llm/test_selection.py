import pytest

from snapsight.llm.selection import filter_by_ids
from tests.helpers import values
from tests.llm.helpers import table


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_keeps_only_selected_ids(spark, set_conf, broadcast_limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    ids = [None, -(2**63), 2**63 - 1, *range(-130, 130), *[63] * 100]
    selected_ids = [None, -(2**63), 999, 63, *range(-129, 130, 3)]
    docs = table(
        spark, [(doc_id, "clash") for doc_id in ids], "doc_id long, word string"
    )
    filtered = filter_by_ids(
        docs, table(spark, [(doc_id,) for doc_id in selected_ids], "doc_id long")
    )
    assert filtered.dtypes == docs.dtypes
    assert values(filtered, "doc_id") == sorted(
        (doc_id,) for doc_id in ids[1:] if doc_id in selected_ids
    )
