"""Loads on small hand-made rows: months that stay as they are, the audit of both loads, landed extracts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from usagelens import schemas
from usagelens.operators import loads
from usagelens.plans import audit
from usagelens.sources import reports
from usagelens.sources.extracts import land_extracts, typed_extract
from usagelens.sources.tables import Warehouse
from usagelens.streaming.usage import UsageReportStream

AS_OF = dt.datetime(2026, 2, 1)


def report(month, fmt, *rows, day=1):
    """A landed report, made up for these tests."""
    lines = [" Total battles: 10", "| Rank | Entity | Usage % | Raw | % |"]
    lines += [f"| {i} | {name} | {usage}% | 5 | 1.0% |" for i, (name, usage) in enumerate(rows, 1)]
    return f"{month}/{fmt}-1695.txt", dt.datetime(2026, 1, day), "\n".join(lines)


def usage_table(spark, rows):
    return spark.createDataFrame([(i, n, f, Decimal(u), 1, m, 1, AS_OF) for i, n, f, u, m in rows], schemas.USAGE_STATS)


def files(state, name):
    """The files that the current version of a table is read from, by part."""
    found = {}
    for (table, part), version in state.last().parts.items():
        if table == name:
            folder = os.path.join(state.root, version, name, f"part={part}")
            found[part] = {(f, os.stat(os.path.join(folder, f)).st_mtime_ns) for f in os.listdir(folder)}
    return found


def test_a_late_report_rewrites_one_month(spark, scratch):
    old = usage_table(spark, [(1, "owl", "a", "5", "2025-01"), (7, "owl", "a", "6", "2025-02"), (3, None, "a", "1", None)])
    runner = UsageReportStream(spark, scratch, old, AS_OF)
    landed = [report("2025-02", "a", ("Owl", 9.5), ("Fox", 3)), report("2025-03", "a", ("Owl", 4))]
    runner.apply(spark.createDataFrame(landed, schemas.USAGE_REPORTS), 0)
    before = files(runner.state, "usage_stats")
    late = spark.createDataFrame([report("2025-02", "a", ("Owl", 8), ("Cat", 2), day=3)], schemas.USAGE_REPORTS)
    runner.apply(late, 1)
    after = files(runner.state, "usage_stats")
    assert {part for part in after if after[part] != before[part]} == {"m2025-02"}
    rows = {(r.entity_name, r.month_year): (r.id, r.usage_percentage) for r in runner.table().collect()}
    assert rows["owl", "2025-02"] == (7, 8) and rows["owl", "2025-01"] == (1, 5) and rows[None, None] == (3, 1)
    assert len({i for i, _ in rows.values()}) == len(rows) == 6 and rows["cat", "2025-02"][0] > 9

    # An older version that arrives last, and a replay, change nothing.
    runner.apply(spark.createDataFrame([report("2025-02", "a", ("Owl", 1), day=2)], schemas.USAGE_REPORTS), 2)
    runner.apply(late, 1)
    assert {(r.entity_name, r.month_year): (r.id, r.usage_percentage) for r in runner.table().collect()} == rows
    # The version of the month that nothing needs any more is gone; another process goes on from the log.
    assert not os.path.exists(os.path.join(scratch, "v0000000000", "usage_stats", "part=m2025-02"))
    assert UsageReportStream(spark, scratch, old, AS_OF).table().count() == 6


def test_a_report_that_never_landed_lowers_the_rate(spark):
    manifest = spark.createDataFrame([(f"2025-0{m}/{f}-1695.txt",) for m in (1, 2) for f in "ab"], "path string")
    landed = spark.createDataFrame(
        [report("2025-01", "a", ("Owl", 5)), report("2025-01", "a", ("Owl", 5)), report("2025-02", "a", ("Owl", 5), ("Fox", 1)),
         report("2025-01", "b", ("Owl", 5)), report("2024-01", "c")], schemas.USAGE_REPORTS)
    old = usage_table(spark, [(1, "owl", "a", "5", "2025-01")])
    rows = reports.explode_rows(landed)
    found = audit.audit_usage(manifest, rows, loads.report_versions(landed, rows), old).collect()
    assert {r.format: tuple(r)[2:] for r in found} == {
        "a": (2, 2, 2, 100.0), "b": (2, 1, 1, 50.0), "c": (1, 0, 0, 0.0), None: (5, 3, 3, 60.0)}
    none = landed.limit(0)
    rows = reports.explode_rows(none)
    empty = audit.audit_usage(manifest.limit(0), rows, loads.report_versions(none, rows), old).collect()
    assert [tuple(r) for r in empty] == [("usage", None, 0, 0, 0, None)]


def test_entities_without_a_valid_document_count_as_attempted(spark, sf0001):
    docs = spark.createDataFrame([("u", 1, AS_OF, "{"), ("u", 1, AS_OF, "{"), ("u", 2, AS_OF, "<html>")], schemas.ENTITY_DOCS)
    wh = Warehouse(spark, sf0001)
    assert [tuple(r) for r in audit.audit_entities(docs, wh.entities).collect()] == [("entities", None, 2, 0, 0, 0.0)]
    assert [tuple(r) for r in audit.audit_entities(docs.limit(0), wh.entities).collect()] == [("entities", None, 0, 0, 0, None)]


def test_merge_with_stored_keys_finds_new_ones_without_the_usage_table(spark):
    old = usage_table(spark, [(1, "owl", "a", "5", "2025-01"), (7, "fox", "a", "4", "2025-01"), (8, None, "a", "4", "2025-01")])
    writes = spark.createDataFrame([("owl", "a", "2025-01", Decimal(6), 1, 9), ("new", "a", "2025-01", Decimal(1), 2, 3)],
                                   "entity_name string, format string, month_year string, usage_percentage decimal(8,4), "
                                   "rank_position int, raw_count long")
    known = spark.createDataFrame(loads.known_keys(old, writes).collect(), "entity_name string, format string, month_year string, id long")
    merged, keys = loads.merge_usage(old, writes, AS_OF, existing=known)
    assert sorted((r.id, r.entity_name, r.usage_percentage) for r in merged.collect()) == [
        (1, "owl", Decimal(6)), (7, "fox", Decimal(4)), (8, None, Decimal(4)), (9, "new", Decimal(1))]
    assert {(r.entity_name, r.id, r.is_new) for r in keys.collect()} == {("owl", 1, False), ("new", 9, True)}


def test_extract_lines_are_decoded_once(spark):
    lines = spark.createDataFrame([('{"id": 1}',)], "value string")
    landed = typed_extract(lines, "usage_stats", AS_OF).where("accepted").drop("value", "accepted")
    assert landed._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_absent_fields_take_defaults_and_nulls_stay(spark, scratch):
    lines = ['{"id": 1, "name": " A\\u00e9\\n ", "created_at": "2020-01-02 03:04:05.123456"}',
             '{"id": 2, "is_default": null, "created_at": null, "height": 12, "unknown": {"x": 1}}',
             '{"id": 3, "is_default": false, "height": "tall"}', "not an object", None]
    usage = ['{"id": 1, "usage_percentage": 12.3456}', '{"id": 2, "usage_percentage": 12345.5}']
    frames = {name: spark.createDataFrame([(v,) for v in rows], "value string")
              for name, rows in (("entities", lines), ("usage_stats", usage))}
    for _ in range(2):  # landing again gives the same tables
        land_extracts(frames, scratch, AS_OF)
        wh = Warehouse(spark, scratch)
        assert sorted(map(tuple, wh.entities.collect())) == [
            (1, " Aé\n ", None, None, None, None, True, dt.datetime(2020, 1, 2, 3, 4, 5, 123456)),
            (2, None, 12, None, None, None, None, None)]
        assert [(r.id, r.usage_percentage, r.created_at) for r in wh.usage_stats.collect()] == [(1, Decimal("12.3456"), AS_OF)]
        rejected = spark.read.parquet(os.path.join(scratch, "entities_rejected.parquet")).collect()
        assert sorted(str(r.value) for r in rejected) == sorted(map(str, lines[2:]))


def test_rows_of_reports_are_counted_without_a_shuffle_by_line(spark):
    text = "Total battles: 9\n| Rank | Entity |\n| 1 | Ash Owl | 5.0% | 10 | 5.0% |\n| 2 | Elm | 4.0% | 9 | 4.0% |\n"
    reports = spark.createDataFrame([("2024-01/a-1695.txt", text)] * 2, "report_path string, content string").selectExpr(
        "report_path", "timestamp_ntz'2024-02-01' fetched_at", "content")
    versions = loads.report_versions(reports)
    assert [(v.reason, v.rows_parsed) for v in versions.collect()] == [(None, 2)]
    assert "line_no" not in versions._jdf.queryExecution().executedPlan().toString()
