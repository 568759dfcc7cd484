"""Tests for the shared operators on multi-partition input, against plain Python references."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cratemart.functions.draws import uniform_hash
from cratemart.operators.allocation import apportion, assign_uniformly, choose_by_weight
from cratemart.operators.checks import DataError, warn_each
from cratemart.operators.cube import cube_count_distinct
from cratemart.operators.dedupe import Feed, get_earliest_records, get_latest_records
from cratemart.operators.hierarchy import roll_up
from cratemart.operators.lookup import enrich, misses
from cratemart.operators.matching import with_best_match
from cratemart.operators.nearest import with_nearest_site
from cratemart.operators.ordering import BLOCK_COL, Blocks, rank_rows
from cratemart.operators.raking import rake
from cratemart.operators.recurrence import linear_recurrence
from cratemart.operators.weights import check_weights_sum_to_one, with_share
from cratemart.sources.literal import create_literal_df
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def table(spark):
    return lambda schema, *rows: create_literal_df(spark, rows, schema)


def test_feed_deduplicates_but_keeps_equal_values_with_different_keys(table):
    feed = Feed(
        table("id int, amount int", (1, 5), (1, 5), (2, 5), (3, None), (3, None)), "id"
    )
    assert collect_sorted_rows(feed.select("amount")) == [(None,), (5,), (5,)]
    assert collect_sorted_rows(feed.where(F.col("amount") > 0).select()) == [
        (1, 5),
        (2, 5),
    ]


def test_latest_and_earliest_records_preserve_nulls(table):
    df = table("id int, version int, a int, b int", (1, 1, 7, None), (1, 2, None, 8))
    assert collect_sorted_rows(get_latest_records(df, ["id"], "version")) == [
        (1, 2, None, 8)
    ]
    assert collect_sorted_rows(get_earliest_records(df, ["id"], "version")) == [
        (1, 1, 7, None)
    ]


def test_enrich_applies_duplicate_key_policy(table):
    df = table("key string", ("once",), ("twice",), ("never",), (None,))
    rate_rows = [("once", 1, 10), ("twice", 3, 5), ("twice", 2, 20), (None, 4, 9)]
    rates_df = table("key string, entry int, rate int", *rate_rows)

    def collect_enriched(on_duplicate):
        joined_df = enrich(
            df, rates_df, "key", on_duplicate, first_by="entry", defaults={"rate": 0}
        )
        return collect_sorted_rows(joined_df.select("key", "rate"))

    assert collect_enriched("first") == [
        ("never", 0),
        ("once", 10),
        ("twice", 20),
        (None, 0),
    ]
    assert set(collect_enriched("fan_out")) - set(collect_enriched("first")) == {
        ("twice", 5)
    }
    assert set(collect_sorted_rows(misses(df, rates_df, "key"))) == {
        ("never",),
        (None,),
    }
    with pytest.raises(DataError, match="'twice' comes 2 times"):
        collect_enriched("error")
    with pytest.raises(ValueError, match="unknown on_duplicate"):
        collect_enriched("last")


@pytest.mark.parametrize(
    ("weights", "shares", "is_whole"),
    [
        ([0.51, 0.51], [0.5, 0.5], True),
        ([3.0, None, -1.0], [1.5, None, -0.5], False),
        ([1.0, -1.0], [None, None], False),
        ([], [], False),
    ],
)
def test_weights_are_normalized_to_shares(table, weights, shares, is_whole):
    df = table("id int, weight double", *enumerate(weights))
    assert [share for _, _, share in collect_sorted_rows(with_share(df))] == shares
    assert check_weights_sum_to_one(df, "the test") == is_whole


def test_ranks_and_running_totals_continue_across_blocks(table):
    rng = random.Random(1)
    groups = ["hot"] * 8 + ["cold", None]
    rows = [(rng.choice(groups), n, rng.choice([None, -3, 5])) for n in range(900)]
    ranked_df = rank_rows(
        table("g string, n int, v int", *rows), [F.desc("n")], by=["g"], running=["v"]
    )
    assert ranked_df.count() == len(rows)
    for row in ranked_df.collect():
        series = {n: v or 0 for g, n, v in rows if g == row.g}
        window_values = [v for n, v in series.items() if n >= row.n]
        assert (row.position, row.running_v) == (len(window_values), sum(window_values))
        assert (row.series_size, row.total_v) == (len(series), sum(series.values()))


def test_tied_rows_share_a_rank(table):
    ranked_df = rank_rows(table("v int", *((n % 10,) for n in range(500))), ["v"])
    assert set(collect_sorted_rows(ranked_df.select("v", "position"))) == {
        (v, 50 * v + 1) for v in range(10)
    }


def test_hot_key_is_range_partitioned_into_balanced_blocks(spark):
    blocks = Blocks.by_range(spark.range(8000).withColumn("g", F.lit(1)), ["g"], ["id"])
    sizes = [size for _, size in blocks.rows.groupBy(BLOCK_COL).count().collect()]
    assert len(sizes) == 8
    assert max(sizes) < 1600


def test_linear_recurrence_matches_sequential_loop_across_blocks_and_batches(table):
    rng = random.Random(2)
    groups = [1] * 8 + [2, None]
    multipliers = [0.0] + [0.999, 1.0, 0.9] * 99
    rows = [
        (rng.choice(groups), n, rng.choice(multipliers), rng.random())
        for n in range(1500)
    ]
    expected, state = {}, defaultdict(float)
    for group, n, multiplier, addend in rows:
        expected[n] = state[group] = multiplier * state[group] + addend
    blocks = Blocks.by_range(
        table("g int, n int, k double, a double", *rows), ["g"], ["n"]
    )
    result_df = linear_recurrence(blocks, F.col("k"), F.col("a"), "x")
    assert dict(result_df.select("n", "x").collect()) == pytest.approx(
        expected, rel=1e-12
    )


def _random_parents(seed, size):
    rng = random.Random(seed)
    ids = rng.sample(range(-size, 10 * size), size)
    return {node: rng.choice([*ids, None, -9999]) for node in ids}


HIERARCHIES = {
    "chain": {n: n - 1 for n in range(130)},
    "star": {n: 0 if n else None for n in range(40)},
    "long ring": {n: (n + 37) % 100 for n in range(100)},
    "rings of 1, 2 and 8 with a tail": {
        **{0: 0, 1: 2, 2: 1},
        **{10 + n: 10 + (n + 1) % 8 for n in range(8)},
        **{-n: 1 - n if n > 1 else 13 for n in range(1, 34)},
    },
    "random": _random_parents(3, 200),
    "nobody": {},
}


@pytest.mark.parametrize("shape", HIERARCHIES)
def test_roll_up_matches_ancestor_traversal(table, shape):
    parents = HIERARCHIES[shape]
    paths = {}
    for node in parents:
        paths[node] = path = [node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])

    def build_expected_row(node):
        last_node = paths[node][-1]
        root_and_depth = (
            (None, None)
            if parents[last_node] in parents
            else (last_node, len(paths[node]) - 1)
        )
        subtree_total = sum(
            descendant**2 + 1 for descendant, path in paths.items() if node in path
        )
        return (node, *root_and_depth, parents[last_node] == node, subtree_total)

    nodes_df = table(
        "id bigint, up bigint, v bigint",
        *((n, p, n**2 + 1) for n, p in parents.items()),
    )
    rollup_df = roll_up(nodes_df, "id", "up", ["v"]).drop("up", "v")
    assert collect_sorted_rows(rollup_df) == [
        build_expected_row(node) for node in sorted(parents)
    ]


def test_cube_count_distinct_matches_builtin_cube(table):
    rng = random.Random(4)
    records = (
        (
            rng.choice("xyz"),
            rng.randrange(3),
            rng.choice(["", "p"]),
            rng.choice([0, n // 3]),
        )
        for n in range(600)
    )
    df = table("a string, b int, c string, id int", *records)
    expected_df = df.cube("a", "b", "c").agg(F.count_distinct("id"))
    assert collect_sorted_rows(
        cube_count_distinct(df, ["a", "b", "c"], "id", "ids")
    ) == collect_sorted_rows(expected_df)


def test_best_match_prefers_exact_match_then_list_order(table):
    candidates = [("CAMIÓN", 2), ("de Camión", 1), ("Jefe de Camión", 3), ("q", 4)]
    candidates_df = table("name string, n int", *candidates)
    expected = {
        "Jefe de Camión": "Jefe de Camión",
        "jefe de camión": "de Camión",
        "Camión": "CAMIÓN",
        "IRAQ": "q",
        "Camion": None,
        "": None,
        None: None,
    }
    texts_df = table("text string", *((text,) for text in expected))
    assert (
        dict(with_best_match(texts_df, "text", candidates_df, "name", "n").collect())
        == expected
    )


def test_nearest_site_matches_brute_force_search(table):
    rng = random.Random(5)

    def sample_coordinates(count):
        clustered = [
            (rng.uniform(18, 18.1), rng.uniform(-70, -69.9)) for _ in range(count)
        ]
        worldwide = [
            (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(count)
        ]
        return clustered + worldwide

    def to_unit_vector(latitude, longitude):
        lat_rad = math.radians(latitude)
        lon_rad = math.radians(longitude)
        return (
            math.cos(lat_rad) * math.cos(lon_rad),
            math.cos(lat_rad) * math.sin(lon_rad),
            math.sin(lat_rad),
        )

    sites = sample_coordinates(30) + [(0.0, -179.99), (0.0, -179.99)]
    query_points = sample_coordinates(150) + [
        (90.0, 0.0),
        (-90.0, 180.0),
        (0.0, 180.0),
        sites[0],
    ]
    expected = {
        n: min(
            range(len(sites)),
            key=lambda site: math.dist(
                to_unit_vector(*point), to_unit_vector(*sites[site])
            ),
        )
        for n, point in enumerate(query_points)
    }

    def make_locations_df(key_col, coordinates):
        rows = (
            (n, *point)
            for n, point in enumerate([*coordinates, (None, 1.0), (91.0, 0.0)])
        )
        return table(f"{key_col} bigint, latitude double, longitude double", *rows)

    nearest_df = with_nearest_site(
        make_locations_df("place", query_points),
        make_locations_df("site", sites),
        "site",
    )
    assert dict(nearest_df.select("place", "site").collect()) == expected


def test_weighted_choice_maps_each_draw_to_exactly_one_option(table):
    option_rows = [(1, "a", 0.1), (1, "b", 1e-30), (1, "c", 0.3)]
    options_df = table("g int, pick string, weight double", *option_rows)
    draws = [0.0, math.nextafter(0.25, 0), 0.25, math.nextafter(1, 0)]
    df = table("g int, n int, u double", *((1, n, u) for n, u in enumerate(draws)))
    chosen_df = choose_by_weight(df, options_df, "g", F.col("u"))
    assert [row[-1] for row in collect_sorted_rows(chosen_df)] == ["a", "a", "c", "c"]


def test_candidates_are_assigned_uniformly_within_their_group(table):
    df = table("id int, g int", *((n, [1, 1, 2, None][n % 4]) for n in range(4000)))
    candidates_df = table(
        "g int, pick int", *((1, n * n) for n in range(4)), (3, 77), (None, 88)
    )
    assigned_df = assign_uniformly(
        df, candidates_df, "g", "pick", uniform_hash("test", "id")
    )
    expected = {(2, None): 1000, (None, None): 1000} | {
        (1, n * n): 500 for n in range(4)
    }
    assert Counter(
        collect_sorted_rows(assigned_df.select("g", "pick"))
    ) == pytest.approx(expected, abs=70)


def test_apportion_is_exact_for_extreme_weights(table):
    weights = [10**18 - 1] * 3 + [1]
    df = table("g int, id int, w bigint", *((1, n, w) for n, w in enumerate(weights)))
    allocated_df = apportion(df, ["g"], "id", "w", F.lit(10**14), "part")
    amounts = [row[-1] for row in collect_sorted_rows(allocated_df)]
    assert sum(amounts) == 10**14
    assert set(amounts[:3]) <= {33_333_333_333_333, 33_333_333_333_334}


def test_raking_matches_both_marginals_and_preserves_odds_ratios(table):
    seed_matrix = np.array([[1.0, 1.2], [2.0, 2.0], [3.3, 3.0]])
    cells_df = table(
        "a int, b string, share double, a_weight double, b_weight double",
        *(
            (a, "xy"[b], seed_matrix[a, b], 1.0 + a, 1.0 + 3 * b)
            for a, b in np.ndindex(3, 2)
        ),
    )
    raked_df = rake(cells_df, "share", {"a": "a_weight", "b": "b_weight"})
    shares = np.reshape([row[2] for row in collect_sorted_rows(raked_df)], (3, 2))
    assert shares.sum(axis=1) == pytest.approx([1 / 6, 2 / 6, 3 / 6], abs=1e-12)
    assert shares.sum(axis=0) == pytest.approx([0.2, 0.8], abs=1e-12)
    assert np.linalg.matrix_rank(shares / seed_matrix, tol=1e-12) == 1


def test_warn_each_logs_every_row(spark, caplog):
    warn_each(spark.range(120), "row {id}")
    assert caplog.messages == [f"row {row_id}" for row_id in range(120)]
