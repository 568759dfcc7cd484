"""Tests for deduplicating redelivered rows."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cratemart.operators import idsets
from cratemart.operators.dedupe import Feed
from cratemart.sources.literal import create_literal_df
from cratemart.sources.schemas import UNIQUE_METADATA
from tests.support import get_final_plan, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

EDGE_KEYS = [-(2**63), -65, -64, -1, 63, 64, 2**63 - 1]


@pytest.fixture
def stored(spark, tmp_path):
    """Return a helper that writes one file per key list, in small row groups, and reads all back."""

    def write_and_read(*key_lists):
        for index, keys in enumerate(key_lists):
            table = pa.table({"key": keys, "amount": [key % 7 or None for key in keys]})
            pq.write_table(table, tmp_path / f"{index}.parquet", row_group_size=100)
        return spark.read.parquet(str(tmp_path))

    return write_and_read


def test_deduplicates_by_key(stored, configure):
    configure({"spark.sql.files.maxPartitionBytes": "8k"})
    rng = random.Random(1)
    keys = sorted({*range(3000), *EDGE_KEYS})
    duplicates = [
        *EDGE_KEYS,
        *rng.choices(keys, k=200),
        *[77] * 1500,
        *[700] * 2,
        *[2000] * 3,
    ]
    feed = Feed(stored(keys, duplicates, keys[:150], keys[:150]), "key")

    assert collect_sorted_rows(feed.select()) == [
        (key, key % 7 or None) for key in keys
    ]
    filtered_feed = feed.where(F.col("key") > 1234).derive(twice=F.col("amount") * 2)
    expected = Counter((key % 7 * 2 or None,) for key in keys if key > 1234)
    assert Counter(collect_sorted_rows(filtered_feed.select("twice"))) == expected


def test_feed_pushes_down_filter_with_one_scan_and_one_shuffle(stored):
    feed = Feed(stored([*range(1000)], [5]), "key").where(F.col("amount") > 3)
    plan = get_final_plan(feed.select("amount"))
    assert "GreaterThan(amount,3)" in plan
    assert plan.count("FileScan") == plan.count("Exchange") == 1


def test_skips_deduplication_when_key_is_marked_unique(stored):
    staged_df = stored([*range(1000)]).withMetadata("key", UNIQUE_METADATA)
    plan = get_final_plan(Feed(staged_df, "key").select("amount"))
    assert "Join" not in plan
    assert "Exchange" not in plan


def test_removes_duplicates_introduced_after_scan(stored):
    duplicated_df = stored([1, 2]).withColumn("n", F.explode(F.lit([0, 0])))
    assert collect_sorted_rows(Feed(duplicated_df, "key").select("key")) == [(1,), (2,)]


def test_count_distinct_ids_is_exact(spark):
    rng = random.Random(2)
    rows = [
        (rng.choice("aab"), rng.choice([*range(200), *EDGE_KEYS, None]))
        for _ in range(900)
    ]
    df = create_literal_df(spark, [*rows, ("only null", None)], "g string, id bigint")
    expected = Counter(group for group, key in set(rows) if key is not None)
    assert dict(idsets.count_distinct_ids(df, ["g"], "id", "ids").collect()) == expected
