"""Tests that jobs minimize writes, shuffles and file listing without changing their results."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from tests.small_chain import VISIT_HEADER
from tests.support import list_data_files, collect_sorted_rows
from wardhouse.operators import dimensions
from wardhouse.sources.drops import read_drop_folder
from wardhouse.sources.tables import Table
from wardhouse.streaming import boards
from wardhouse.warehouse.facts import (
    join_visit_dimensions,
    profile_surrogate_keys,
    denormalise_fact,
)
from wardhouse.warehouse.model import DIM_PATIENTS, FACT_VISITS


@pytest.fixture
def shuffled_columns(capsys):
    """Return a function that finds the names of the shuffled columns in a DataFrame's plan."""

    def get_shuffled_columns(df) -> set[str]:
        df.explain("formatted")
        exchange_inputs = re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
        return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))

    return get_shuffled_columns


@pytest.mark.parametrize(("per_file", "gathered"), [(10, True), (30_000, False)])
def test_write_repartitions_only_to_avoid_small_files(
    spark, tmp_path, per_file, gathered
):
    num_tasks = spark.sparkContext.defaultParallelism
    size = num_tasks * per_file
    table = Table(spark, str(tmp_path), "id bigint")
    df = spark.range(2 * size, numPartitions=num_tasks)
    table.commit(table.draft_by(df, expr("id % 2 AS parity"), sizes=[size, size]))
    assert len(list_data_files(table)) == (2 if gathered else 2 * num_tasks)
    for parity in (0, 1):
        actual = collect_sorted_rows(
            table.read_parts([str(parity)]), "count(*)", "sum(id)"
        )
        assert actual == [(size, sum(range(parity, 2 * size, 2)))]


def write_multi_site_drop(
    folder: Path, num_sites: int, file_name: str, *lines: str
) -> str:
    """Write the same synthetic file for every site and return the drop folder path."""
    for site in range(num_sites):
        (folder / f"site{site}").mkdir(parents=True)
        (folder / f"site{site}" / file_name).write_text("\n".join(lines))
    return str(folder)


def get_max_tasks_per_stage(spark, query) -> int:
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def test_stream_lists_files_on_the_driver(spark, configure, tmp_path):
    configure("spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000")
    num_sites = 40 + spark.sparkContext.defaultParallelism
    original_conf = spark.conf.getAll
    drop_dir = write_multi_site_drop(
        tmp_path / "in", num_sites, "20240402Visits.csv", VISIT_HEADER, "9:00,1"
    )
    files_df = read_drop_folder(spark, drop_dir, "visits", streaming=True)
    totals = Table(spark, f"{tmp_path}/totals", boards.SITE_TOTALS_SCHEMA)
    query = boards.total_site_days(files_df, totals, f"{tmp_path}/checkpoint")
    assert get_max_tasks_per_stage(spark, query) < num_sites
    assert (
        collect_sorted_rows(totals.read(), "file_count", "line_count")
        == [(1, 1)] * num_sites
    )
    assert files_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_each_task_reads_many_small_site_files(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    drop_dir = write_multi_site_drop(
        tmp_path, 100 * num_cores, "20240402Visits.csv", VISIT_HEADER
    )
    files_df = read_drop_folder(spark, drop_dir)
    partition_sizes = collect_sorted_rows(
        files_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert partition_sizes == [(100,)] * num_cores
