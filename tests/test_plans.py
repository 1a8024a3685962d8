"""Tests for physical plan properties that only matter at scale, and for shared scratch storage."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from chartmill import catalogue
from chartmill.analytics.markets import build_combined_charts
from chartmill.analytics.networks import split_credits, build_performer_pairs
from chartmill.incremental.archive import weekly_fact
from chartmill.plans.marts import build_artist_summary
from chartmill.sources import files, scratch
from chartmill.sources.feeds import explode_document_entries, parse_documents
from chartmill.sources.tables import read_table
from tests import builders
from tests.builders import fetch, raw, raw_tracks
from tests.support import get_final_plan, get_plan_metrics, settings

QUERIES = catalogue.discover_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield lambda name: get_final_plan(QUERIES[name](spark, sample_dir))


def test_top_artists_prunes_columns_and_has_no_join(plan_of):
    plan = plan_of("top_artists")
    assert "ReadSchema: struct<track_name:string,artist_name:string>" in plan
    assert "TakeOrderedAndProject" in plan and "Join" not in plan


def test_market_filter_is_pushed_down_without_shuffle(plan_of):
    plan = plan_of("filter_tracks")
    assert "EqualTo(chart_market,us)" in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["stg_artists", "market_top_tracks", "top_artists_per_filter"]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, name):
    limit_nodes = [
        line for line in plan_of(name).splitlines() if "WindowGroupLimit" in line
    ]
    assert any(line.endswith("Partial") for line in limit_nodes)


def test_combined_charts_partition_count_scales_with_input_size(spark, folder):
    partition_counts = []
    for num_charts in (100, 1000):
        fetches = (
            fetch(n, (f"{n}-{m}" for m in range(50)), chart_id=n)
            for n in range(num_charts)
        )
        builders.entries(spark, *fetches).coalesce(1).write.parquet(
            f"{folder}/{num_charts}"
        )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
            combined_df = build_combined_charts(
                spark.read.parquet(f"{folder}/{num_charts}")
            )
            partition_counts.append(
                max(
                    get_plan_metrics(
                        combined_df, "ShuffleExchangeExec", "numPartitions"
                    )
                )
            )
    assert partition_counts[1] >= 3 * partition_counts[0]


@pytest.mark.parametrize(
    ("name", "scans"), [("check_not_null", 4), ("check_relationships", 4)]
)
def test_checks_scan_each_model_once_even_without_broadcasts(
    spark, plan_of, name, scans
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert plan_of(name).count("FileScan") <= scans


def test_artist_summary_scans_fact_table_once_without_join(spark, sample_dir):
    plan = get_final_plan(
        build_artist_summary(QUERIES["fct_track_performance"](spark, sample_dir))
    )
    assert plan.count("FileScan") == 1 and "Join" not in plan


def test_weekly_fact_plan_scans_archive_once(spark, sample_dir):
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": -1}
    with settings(
        spark, {**no_broadcast_conf, "spark.sql.maxMetadataStringLength": 1000}
    ):
        plan = get_final_plan(
            weekly_fact(read_table(spark, sample_dir, "chart_entries"))
        )
    assert plan.count("chart_entries.parquet") == 1


def test_performer_pairs_of_large_credit_are_distributed_across_partitions(spark):
    credit = " & ".join(map(str, range(2000)))
    with settings(spark, {"spark.sql.shuffle.partitions": 32}):
        pairs_df = build_performer_pairs(
            split_credits(raw_tracks(spark, raw(artist_name=credit)))
        )
        partition_sizes = [
            size
            for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 2000 * 1999
        and max(partition_sizes) <= sum(partition_sizes) * 0.3
    )


def test_flattening_parses_json_once_without_shuffle(spark, sample_dir):
    entries_df = explode_document_entries(
        parse_documents(read_table(spark, sample_dir, "chart_feeds"))
    )
    plan = get_final_plan(entries_df)
    assert plan.count("parseJson") == 1 and "Exchange" not in plan


def make_stub_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch.new_scratch_path(session, "step").startswith(
        "hdfs:///shared/chartmill/step-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_stub_session("yarn", {}))


def test_disposable_scratch_cleans_up_only_its_own_tables_on_error(spark):
    existing_df = scratch.written(spark.range(3))
    with pytest.raises(RuntimeError), scratch.disposable_scratch(spark):
        temp_files = scratch.written(spark.range(3)).inputFiles()
        raise RuntimeError("made-up failure of a job")
    assert temp_files and not any(files.exists(spark, path) for path in temp_files)
    assert existing_df.count() == scratch.written(spark.range(3)).count() == 3
