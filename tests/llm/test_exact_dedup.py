"""Tests for exact deduplication."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cratemart.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from cratemart.llm.frames import with_group_totals
from tests.support import collect_sorted_rows


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "content_hash", [md5_bytes, F.length], ids=["md5", "colliding"]
)
def test_groups_by_content_despite_hash_collisions(documents, content_hash):
    rows = [(5, "a b"), (3, "a\t\r\nb"), (3, "a\t\r\nb"), (None, "a\x0bb")]
    rows += [(4, "A b"), (6, "a\xa0b")]
    rows += [(7, None), (8, ""), (9, " "), (10, "\n\n"), (None, "z"), (None, "z")]
    result = find_exact_duplicates(documents(rows), content_hash=content_hash)
    assert Counter(collect_sorted_rows(result)) == Counter(
        [
            (3, "a b", 3, 4, True),
            *[(doc_id, "a b", 3, 4, False) for doc_id in (3, 5, None)],
            (4, "A b", 4, 1, True),
            (6, "a\xa0b", 6, 1, True),
            (7, "", 7, 2, True),
            (8, "", 7, 2, False),
            (9, " ", 9, 2, True),
            (10, " ", 9, 2, False),
            (None, "z", None, 2, True),
            (None, "z", None, 2, False),
        ]
    )


def test_large_group_keeps_one_row_with_original_whitespace(documents):
    rows = [
        (1, "hot  text"),
        *((n, "hot text") for n in range(2, 5000)),
        (0, "hot text!"),
    ]
    assert collect_sorted_rows(drop_exact_duplicates(documents(rows))) == [
        (0, "hot text!"),
        (1, "hot  text"),
    ]


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_is_distributed_across_all_partitions(spark):
    df = spark.range(30_000, numPartitions=4).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    result = with_group_totals(df, ["key"], "id", F.count("*").alias("size"))
    partition_stats = (
        result.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("size"))
        .collect()
    )
    assert [max_group_size for _, _, max_group_size in partition_stats] == [10_000] * 8
    assert max(row_count for _, row_count, _ in partition_stats) < 1.2 * 30_000 / 8
