"""Test that task count, not task size, scales with invoice lines and that results are unchanged."""

import math
import re

import pytest

from storelytics import Store, session
from storelytics.definitions import discover_queries
from tests.support import assert_matches_definition, without_broadcasts, written_plans


@pytest.fixture
def sized_plans(spark, messy, monkeypatch):
    """Provide a runner that simulates a large store and returns write plans and expected task count."""
    line_count = Store.from_folder(spark, messy)["invoice_line"].count()
    monkeypatch.setattr(session, "ROWS_PER_TASK", line_count // 10)

    def run_query(name: str) -> tuple[str, int]:
        original_conf = spark.conf.getAll
        with without_broadcasts(spark), written_plans() as plans:
            result = discover_queries()[name](spark, messy)
        assert spark.conf.getAll == original_conf
        assert_matches_definition(result, name, messy)
        return "".join(plans), math.ceil(line_count / session.ROWS_PER_TASK)

    return run_query


def get_shuffle_partition_counts(key: str, plans: str) -> set[int]:
    return {
        int(count)
        for count in re.findall(rf"hashpartitioning\({key}#.*, (\d+)\)", plans)
    }


def test_trending_genres_scales_shuffle_partitions_with_input(sized_plans):
    plans, num_tasks = sized_plans("stream_trending_genres")
    assert get_shuffle_partition_counts("invoice_id", plans) == {num_tasks}


def test_dashboard_cube_scales_shuffle_partitions_with_input(sized_plans):
    plans, num_tasks = sized_plans("dashboard_cube")
    assert (
        get_shuffle_partition_counts("invoice_id", plans)
        == get_shuffle_partition_counts("customer_id", plans)
        == {num_tasks}
    )


def test_top_track_per_customer_scales_shuffle_partitions_with_input(sized_plans):
    plans, num_tasks = sized_plans("top_track_per_customer")
    assert (
        get_shuffle_partition_counts("invoice_id", plans)
        == get_shuffle_partition_counts("customer_id", plans)
        == {num_tasks}
    )
