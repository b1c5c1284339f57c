"""Tests for approximate aggregations against exact results."""

from decimal import Decimal
from random import Random

import pytest

from chartspark.plans.clinical.laboratory import approx_lab_percentiles
from chartspark.plans.utilization.volumes import (
    approx_distinct_patients,
    estimate_distinct_patients,
)
from chartspark.sources.outputs import Output
from tests.support.compare import collect_records, run_sql
from tests.support.odd_hospital import generate_edge_case_tables
from tests.support.tables import result


def compute_exact_counts(source: str, group_expr: str, where: str = "true") -> dict:
    sql = f"""
        SELECT service_unit_name AS unit, {group_expr} AS span, count(*), count(DISTINCT mrn)
        FROM (SELECT *, strftime(visit_date, '%Y-%m') AS month FROM visits)
        WHERE gc_visit_status <> 'X020^006' AND unit || mrn || month IS NOT NULL AND {where}
        GROUP BY ALL
    """
    rows = (tuple(row.values()) for row in collect_records(run_sql(sql, source)))
    return {row[:2]: row[2:] for row in rows}


def assert_close(estimates: dict, exact: dict) -> None:
    assert estimates.keys() == exact.keys()
    for key, (visit_count, patient_count) in exact.items():
        assert estimates[key] == (
            visit_count,
            pytest.approx(patient_count, rel=0.03, abs=1),
        )


@pytest.mark.parametrize("hospital", ["odd", "sample"])
def test_distinct_patients_by_month_overall_and_for_month_range(
    spark, odd, samples, output, hospital
):
    source = odd if hospital == "odd" else str(samples / "sf0.1")
    rows = approx_distinct_patients(spark, source, output).collect()
    exact = compute_exact_counts(source, "month") | compute_exact_counts(
        source, "'ALL'"
    )
    assert_close({row[:2]: row[2:] for row in rows}, exact)

    sketches_df = Output.under(spark, output, "patient_sketches").read()
    rows = estimate_distinct_patients(sketches_df, "2025-07", "2026-03").collect()
    exact = compute_exact_counts(
        source, "'span'", "month BETWEEN '2025-07' AND '2026-03'"
    )
    assert_close({(row[0], "span"): row[1:] for row in rows}, exact)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, hospital_of):
    rng = Random(6)
    skewed_values = [
        Decimal(int(rng.lognormvariate(8, 2))) / 100 for _ in range(60_000)
    ]
    hot_key_results = [
        result(fraction_name="Hb", metric_result_value=value) for value in skewed_values
    ]
    results = generate_edge_case_tables(seed=1)["lab_results"] + hot_key_results
    groups = {}
    for row in results:
        *key, value = row["item_id"], row["fraction_name"], row["metric_result_value"]
        if None not in (*key, value):
            groups.setdefault(tuple(key), []).append(value)

    actual = approx_lab_percentiles(spark, hospital_of(lab_results=results)).collect()
    assert sorted(row[:2] for row in actual) == sorted(groups)
    for row in actual:
        values = sorted(groups[row[:2]])
        count = len(values)
        assert row[2:5] == (count, values[0], values[-1])
        for quantile, estimate in zip((0.025, 0.5, 0.975), row[5:]):
            tolerance = 0.005 * count + 1
            acceptable_values = [
                v
                for rank, v in enumerate(values, 1)
                if abs(rank - quantile * count) <= tolerance
            ]
            assert estimate in acceptable_values
