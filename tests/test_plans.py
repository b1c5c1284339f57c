"""Check physical plans for the scan, shuffle and pushdown behavior needed on large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from chartspark import Hospital
from chartspark.operators.documents import build_documents
from chartspark.plans.extract.documents import load_extract_charts, extract_page
from chartspark.plans.history.single import patient_history
from chartspark.plans.logs.reports import search_logs_by_time
from chartspark.plans.quality.records import documentation_completeness
from chartspark.plans.sections.tables import section_surgery
from chartspark.profiles import EXTRACT
from tests.support.compare import get_executed_plan
from tests.support.tables import settings


@pytest.fixture(autouse=True)
def whole_plans_without_broadcasts(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "100000",
        "spark.sql.debug.maxToStringFields": "1000",
    }
    with settings(spark, conf_overrides):
        yield


def find_file_scans(plan: str, relation: str) -> list[str]:
    return re.findall(rf"FileScan .*/{relation}\.parquet.*", plan)


def test_extract_scans_text_once_and_shuffles_sections_once(spark, odd):
    plan = get_executed_plan(
        build_documents(load_extract_charts(Hospital(spark, odd)), EXTRACT)
    )
    assert len(find_file_scans(plan, "chart_entries")) == 3
    assert (
        sum("note_text" in scan for scan in find_file_scans(plan, "chart_entries")) == 1
    )
    (lab_results_scan,) = find_file_scans(plan, "lab_results")
    assert "reference_range" not in lab_results_scan
    # One shuffle each for the sections, the IDs they are checked against, and the headers.
    assert len(re.findall(r"Exchange hashpartitioning\(visit_id#\w+, \d+\)", plan)) == 3


def test_single_section_pushes_down_filter_and_prunes_columns(spark, odd):
    (scan,) = find_file_scans(
        get_executed_plan(section_surgery(spark, odd)), "chart_entries"
    )
    assert "EqualTo(kind,surgery)" in scan
    assert "note_text" not in scan


@pytest.mark.parametrize(
    "call",
    [
        lambda spark, source: extract_page(spark, source, limit=20).documents,
        lambda spark, source: patient_history(spark, source, mrn=99999, last_n=9),
    ],
    ids=["page", "history"],
)
def test_small_visit_lookup_pushes_key_filter_to_every_scan(
    spark, samples, monkeypatch, call
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_spy(writer, path):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    plans.append(get_executed_plan(call(spark, str(samples / "sf0.01"))))
    key_patterns = {
        "visits": "visit_id|registration_no|registration_id",
        "chart_entries": "visit_id|mrn",
        "exam_orders": "visit_id",
        "detail_lines": "parent_id",
        "lab_results": "charge_transaction_id",
    }
    for relation, key in key_patterns.items():
        scans = find_file_scans("\n".join(plans), relation)
        assert scans and all(
            re.search(rf"(In|EqualTo|GreaterThan)\(({key}),", s) for s in scans
        )
    assert len(find_file_scans("\n".join(plans), "chart_entries")) == 2


def test_counting_sections_skips_text_rendering(spark, odd):
    plan = get_executed_plan(documentation_completeness(spark, odd))
    assert "collect_list" not in plan
    assert "hpi_summary" not in plan


def test_time_range_is_pushed_down_to_log_scan(spark, odd):
    (scan,) = find_file_scans(
        get_executed_plan(search_logs_by_time(spark, odd)), "service_logs"
    )
    assert "GreaterThanOrEqual(line_text,[2026-09-06T09:00:00)" in scan
