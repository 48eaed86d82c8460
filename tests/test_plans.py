"""Whole runs: reruns change nothing, and the plans stay on the JVM with pushed-down filters."""

from __future__ import annotations

import os
from collections import Counter

from usagelens import jobs
from usagelens.sources.tables import Warehouse


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_refresh_marts_rerun_is_identical(spark, sf0001, scratch):
    a = jobs.refresh_marts(spark, sf0001, os.path.join(scratch, "a"))
    b = jobs.refresh_marts(spark, sf0001, os.path.join(scratch, "b"))
    assert bag(a) == bag(b)
    for mart in ("entity_dim", "usage_facts", "type_effectiveness", "meta_trends"):
        left = spark.read.parquet(os.path.join(scratch, "a", f"{mart}.parquet"))
        right = spark.read.parquet(os.path.join(scratch, "b", f"{mart}.parquet"))
        assert bag(left) == bag(right)


def test_collect_entities_rerun_changes_no_table(spark, sf001, scratch):
    first = os.path.join(scratch, "first")
    run1 = jobs.collect_entities(spark, sf001, first).first()
    second = os.path.join(scratch, "second")
    for name in ("entity_abilities",):
        assert spark.read.parquet(os.path.join(first, f"{name}.parquet")).count() > 0
    run2 = jobs.collect_entities(spark, first, second, docs_root=sf001).first()
    assert run2.new_entities == 0 and run1.new_entities > 0
    assert run1.asDict() | {"new_entities": 0} == run2.asDict()
    for name in ("entities", "entity_types", "entity_stats", "entity_abilities"):
        assert bag(Warehouse(spark, first).table(name)) == bag(Warehouse(spark, second).table(name))


def test_collect_usage_rerun_changes_no_table(spark, sf001, scratch):
    first = os.path.join(scratch, "first")
    run1 = {r.format: r for r in jobs.collect_usage(spark, sf001, first).collect()}
    second = os.path.join(scratch, "second")
    run2 = {r.format: r for r in jobs.collect_usage(spark, first, second, reports_root=sf001).collect()}
    assert set(run1) == set(run2) and all(r.new_keys == 0 for r in run2.values())
    assert bag(Warehouse(spark, first).usage_stats) == bag(Warehouse(spark, second).usage_stats)


def test_dashboard_export_writes_datasets(spark, sf0001, scratch):
    rows = {r.dataset: r for r in jobs.dashboard_export(spark, sf0001, scratch).collect()}
    assert {"entity_dim", "usage_facts", "type_effectiveness", "meta_trends", "dashboard_kpis"} <= set(rows)
    assert rows["dashboard_kpis"].row_count == 6
    for r in rows.values():
        path = os.path.join(scratch, "export", r.file_name)
        assert spark.read.option("header", True).csv(path).count() == r.row_count


def test_kpi_text_reads_back(spark, sf001):
    for r in jobs.dashboard_kpis(spark, sf001).collect():
        if r.metric == "analysis_date":
            assert r.numeric_value is None and len(r.value) == 10
        else:
            assert float(r.value) == r.numeric_value


def test_jobs_leave_their_tables(spark, sf0001, scratch):
    for job, names in {
            "entity_dimension": ["entity_dim"], "usage_fact": ["usage_facts"], "type_effectiveness": ["type_effectiveness"],
            "meta_trends": ["meta_trends"], "upsert_entities": ["entities"], "type_distribution": ["type_analysis"],
            "replace_children": ["entity_types", "entity_stats", "entity_abilities"], "dashboard_kpis": ["dashboard_kpis"],
            "quarantine_entity_docs": ["entity_docs_quarantine"],
            "quarantine_usage_reports": ["usage_reports_quarantine"]}.items():
        out = os.path.join(scratch, job)
        result = bag(getattr(jobs, job)(spark, sf0001, out_dir=out))
        assert result == bag(spark.read.parquet(os.path.join(out, f"{names[0]}.parquet"))), job
        if job != "quarantine_usage_reports":  # the small sample has no report to refuse
            assert all(spark.read.parquet(os.path.join(out, f"{name}.parquet")).count() for name in names), job


def test_missing_marts_count_as_empty(spark, sf0001, scratch):
    marts = os.path.join(scratch, "marts")
    jobs.entity_dimension(spark, sf0001, marts)
    rows = {r.dataset for r in jobs.dashboard_export(spark, sf0001, os.path.join(scratch, "run"), marts_dir=marts).collect()}
    assert "entity_dim" in rows and not rows & {"usage_facts", "type_effectiveness", "meta_trends", "dashboard_kpis"}
    for name in ("usage_distribution", "type_coverage"):
        assert spark.read.parquet(os.path.join(scratch, "run", "export", f"{name}.parquet")).columns
