"""Tests that packed postings round-trip and that the session config is restored."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salesmart.llm.bundles import POSTINGS_PER_TASK, PostingPacker
from salesmart.llm.scratch import configured
from tests.support.tables import collect_sorted_rows


@pytest.mark.parametrize(
    ("partition", "row"), [(0, 0), (50, 40_000), (900_000, 70_000_000)]
)
def test_gather_restores_node_ids_and_flags_duplicate_tags_per_bucket(
    spark, partition, row
):
    max_node_id = (partition << 33) + row
    high_tag = 5 << 60
    low_tag = -3 << 60
    expected = [
        (0, low_tag, 0, True),
        (0, low_tag, max_node_id, True),
        (0, 0, partition << 33, False),
        (0, high_tag, row, False),
        (1, high_tag, max_node_id, False),
    ]
    postings_df = spark.createDataFrame(
        [posting[:3] for posting in expected], ["bucket", "tag", "node"]
    )
    gathered_df = PostingPacker.of(postings_df, F.lit(1)).gather(postings_df)
    assert sorted(collect_sorted_rows(gathered_df)) == expected


def test_partition_count_scales_with_posting_count(spark):
    for num_tasks in (1000, 60_000):
        settings = PostingPacker.of(
            spark.range(num_tasks).toDF("node"), F.lit(POSTINGS_PER_TASK)
        ).settings
        assert settings["spark.sql.files.minPartitionNum"] == str(num_tasks)
        assert settings["spark.sql.shuffle.partitions"] == str(num_tasks)


def test_session_config_is_restored_on_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(RuntimeError), configured(spark, PostingPacker().settings):
        assert PostingPacker().settings.items() <= spark.conf.getAll.items()
        raise RuntimeError
    assert spark.conf.getAll == original_conf
