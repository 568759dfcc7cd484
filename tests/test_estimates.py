"""Tests that validate sketches and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date

import pytest

from cratemart.plans.customers.reach import (
    REACH_SUMMARIES,
    outlet_reach_approx,
    estimate_reach_by_period,
)
from cratemart.plans.customers.value import ticket_percentiles_approx
from cratemart.plans.quality.audits import invoice_audit_sample, sample_invoices
from cratemart.sources.raw import RawTables
from tests.support import query_rows, collect_sorted_rows, make_sale

PARAMETRIZE_DATASETS = pytest.mark.parametrize("dataset", ["sf0.1", "messy", "empty"])


@PARAMETRIZE_DATASETS
def test_approx_reach_is_close_to_exact_distinct_count(
    spark, datasets, dataset, output_dir
):
    exact = query_rows(
        datasets[dataset],
        """
        SELECT sku, period, count(*), count(DISTINCT outlet_id)
        FROM sales, unnest([strftime(sale_date, '%Y-%m'), strftime(sale_date, '%Y'), 'all'])
            periods(period)
        WHERE sku IS NOT NULL AND outlet_id IS NOT NULL GROUP BY ALL ORDER BY ALL
        """,
        uses=["sales"],
    )
    estimated = collect_sorted_rows(
        outlet_reach_approx(spark, datasets[dataset], output_dir)
    )
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert [row[3] for row in estimated] == pytest.approx(
        [row[3] for row in exact], 0.03, 1
    )
    assert (
        collect_sorted_rows(
            estimate_reach_by_period(REACH_SUMMARIES.read(spark, output_dir))
        )
        == estimated
    )


@PARAMETRIZE_DATASETS
def test_ticket_quantiles_are_observed_values_within_rank_tolerance(
    spark, datasets, dataset
):
    tickets = defaultdict(list)
    for channel, year, value in query_rows(
        datasets[dataset],
        """
        SELECT channel, year(sale_date) AS year, sum(net) FROM located_sales
        GROUP BY channel, year, invoice_id ORDER BY 3
        """,
        uses=["located_sales"],
    ):
        tickets[channel, year].append(value)
    estimates = ticket_percentiles_approx(spark, datasets[dataset]).collect()
    assert {row[:2]: row.ticket_count for row in estimates} == {
        group: len(values) for group, values in tickets.items()
    }
    for channel, year, count, *quantiles in estimates:
        assert quantiles == sorted(quantiles)
        values, tolerance = tickets[channel, year], 0.001 * count + 1
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


@PARAMETRIZE_DATASETS
def test_audit_samples_up_to_three_distinct_invoices_per_group(
    spark, datasets, dataset
):
    groups = query_rows(
        datasets[dataset],
        """
        SELECT seller_id, year(sale_date), list(DISTINCT invoice_id) FROM invoice_lines
        WHERE seller_id IS NOT NULL GROUP BY ALL
        """,
    )
    invoices = {(seller, year): set(ids) for seller, year, ids in groups}
    sampled_ids = defaultdict(set)
    sample_df = invoice_audit_sample(spark, datasets[dataset])
    for *group, slot, invoice_id, population in collect_sorted_rows(sample_df):
        sampled_ids[tuple(group)].add(invoice_id)
        assert (slot, population) == (
            len(sampled_ids[tuple(group)]),
            len(invoices[tuple(group)]),
        )
    for group, ids in invoices.items():
        assert sampled_ids[group] <= ids
        assert len(sampled_ids[group]) == min(3, len(ids))


def test_audit_sample_is_unbiased_by_line_count_and_deterministic_per_seed(
    spark, data_dir
):
    sale_date = date(2024, 1, 1)
    lines = [
        make_sale(
            100 * seller + n,
            sale_date,
            seller_id=seller,
            invoice_id=6 * seller + min(n, 5),
        )
        for seller in range(1000)
        for n in range(20)
    ]
    raw = RawTables(spark, data_dir(invoice_lines=lines))
    sample = collect_sorted_rows(sample_invoices(raw.invoice_lines))
    sample_counts = Counter(invoice_id % 6 for _, _, _, invoice_id, _ in sample)
    assert sample_counts == pytest.approx(dict.fromkeys(range(6), 500), rel=0.12)
    assert (
        collect_sorted_rows(sample_invoices(raw.invoice_lines.repartition(5))) == sample
    )
    assert collect_sorted_rows(sample_invoices(raw.invoice_lines, seed=1)) != sample
