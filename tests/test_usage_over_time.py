"""Moves, catalog history, month-to-month changes, name links and reconciliation on hand-worked rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal
from itertools import combinations_with_replacement, product

import pytest

from tests.test_docs import T0, URL, body, rows
from tests.test_loads import AS_OF, report, usage_table
from usagelens import schemas
from usagelens.operators import cube, evolution, history, links, loads, model, moves, reconcile
from usagelens.operators.usage import clean_usage
from usagelens.sources import reports

DAY = dt.timedelta(days=1)


def known(*names):
    return [{"move": {"name": n, "url": f"{URL}/move/{i}/"}} for i, n in enumerate(names)]


def test_move_pairs_match_a_plain_count(spark):
    learnt = {1: ("owl", ["cut", "fly", "cut", None]), 2: ("fox", ["fly", "bite", "cut"]), 3: ("cat", []), 4: ("elk", ["fly"])}
    docs = [(i, T0, body(i, name, moves=known(*m))) for i, (name, m) in learnt.items()]
    docs += [docs[0], (4, T0 - DAY, body(4, "elk", moves=known("old"))), (5, T0, body(5, "ant", moves=...)), (6, T0, "{")]
    usage = clean_usage(usage_table(spark, [(1, "Owl", "a", "5", "2025-01"), (2, "owl", "b", "2", "2025-01"), (3, "fox", "a", "1", None)]))
    winners = moves.winning_moves(rows(spark, docs))
    weight, want = {1: 3.5, 2: 1.0}, {}
    for i, (_, m) in learnt.items():
        for pair in combinations_with_replacement(sorted({x for x in m if x}), 2):
            n, w = want.get(pair, (0, 0.0))
            want[pair] = n + 1, w + weight.get(i, 0.0)
    assert {(r.move_a, r.move_b): (r.entity_count, r.usage_weight) for r in moves.move_combinations(winners, usage).collect()} == want
    assert {tuple(r) for r in moves.entity_moves(winners).where("entity_id = 2").collect()} == {(2, 0, "fly"), (2, 1, "bite"), (2, 2, "cut")}


def test_going_back_to_old_values_starts_a_version(spark):
    light, heavy = body(1), body(1, weight=90, base_experience=None)
    docs = [(1, T0, light), (1, T0 + DAY, light + " "), (1, T0 + 2 * DAY, heavy), (1, T0 + 2 * DAY, heavy),
            (1, T0 + 3 * DAY, body(1, weight=90, base_experience=...)), (1, T0 + 4 * DAY, light), (1, T0 + 5 * DAY, "{"),
            (2, T0, body(2, types=[{"slot": 2, "type": {"name": None, "url": f"{URL}/type/3/"}},
                                   {"slot": 1, "type": {"name": "ice", "url": f"{URL}/type/2/"}}]))]
    found = sorted(history.entity_history(rows(spark, docs)).collect())
    assert [(r.entity_id, r.version_no, r.valid_from, r.valid_to, r.weight) for r in found] == [
        (1, 1, T0, T0 + 2 * DAY, 85), (1, 2, T0 + 2 * DAY, T0 + 4 * DAY, 90), (1, 3, T0 + 4 * DAY, None, 85), (2, 1, T0, None, 85)]
    assert found[3].types == ["ice", None] and tuple(found[0].stats[0]) == ("attack", 41)


def test_entries_exits_and_shift(spark):
    usage = clean_usage(usage_table(spark, [
        (1, "owl", "a", "10", "2025-1"), (2, "fox", "a", "4", "2025-01"), (3, "Owl", "A", "6", "2025-01"),
        (4, "fox", "a", "5", "2025-03"), (5, "cat", "a", "5", "2025-03"), (6, "elk", "a", "9", "March"), (7, "elk", "b", "9", "2025-02")]))
    assert sorted(map(tuple, evolution.meta_evolution(usage).collect())) == [
        ("A", "2025-01", 2, None, None, None, "owl", None), ("A", "2025-03", 2, 1, 1, 14.0, "cat", True),
        ("B", "2025-02", 1, None, None, None, "elk", None)]


def test_cube_matches_a_plain_count(spark):
    rows = [(e, f, m, g, t, Decimal(u)) for e, f, m, g, t, u in [
        (1, "A", "2025-1", 1, "ice", "12"), (1, "A", "2025-01", 1, "ice", "3"), (2, "A", "2024-12", 1, None, "10"),
        (2, "B", "bad", 1, None, "1"), (3, "B", None, 2, "ice", "0.5"), (3, "A", "2025-02", 2, "ice", "9.9999")]]
    data = spark.createDataFrame(rows, "entity_id long, format string, month_year string, generation int, "
                                       "primary_type string, usage_percentage decimal(8,4)")
    groups: dict[tuple, list] = {}
    for e, f, m, g, t, u in rows:
        month = f"{m[:5]}{int(m[5:]):02}" if m and m[:4].isdigit() else None
        values = {"format": f, "year": month and int(month[:4]), "month_year": month, "generation": g, "primary_type": t}
        for time in ((), ("year",), ("year", "month_year")):
            for others in product([0, 1], repeat=3):
                split = {*time, *(k for k, on in zip(("format", "generation", "primary_type"), others, strict=True) if on)}
                key = ",".join(k for k in values if k in split), *(v if k in split else None for k, v in values.items())
                groups.setdefault(key, []).append((e, u))
    found = {tuple(r)[:6]: tuple(r)[6:] for r in cube.usage_cube(data).collect()}
    assert len({key[0] for key in found}) == 24
    assert found == {k: (len(v), len({e for e, _ in v}), len({e for e, u in v if u >= 10}),
                         pytest.approx(float(sum(u for _, u in v)) / len(v)), max(u for _, u in v)) for k, v in groups.items()}


def test_cube_moves_usage_rows_once(spark, monkeypatch):
    monkeypatch.setattr(cube, "TASK_ROWS", 1)
    data = spark.createDataFrame([(1, "A", "2025-01", 1, "ice", Decimal(1))], "entity_id long, format string, month_year string, "
                                 "generation int, primary_type string, usage_percentage decimal(8,4)")
    plan = cube.usage_cube(data)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2 and "Expand" not in plan  # rows by entity, then sums by group


def test_names_link_despite_accents_and_punctuation(spark):
    catalog = spark.createDataFrame([(4, "frost-owl"), (2, "Frost Owl"), (3, "--"), (5, "mr.-tide")], "id long, name string")
    names = ["fróst owl", "fro\u0301st owl", "Frost-Owl", "Frost-Owl", "!", "nobody", None]
    usage = usage_table(spark, [(i, n, "a", "1", "2025-01") for i, n in enumerate(names)])
    assert {r.entity_name: (r.entity_ids, r.key_match, r.usage_rows) for r in links.link_usage_names(catalog, usage).collect()} == {
        "fróst owl": ([2, 4], False, 1), "fro\u0301st owl": ([2, 4], True, 1), "Frost-Owl": ([2, 4], True, 2),
        "!": ([], False, 1), "nobody": ([], False, 1)}


def test_missing_stale_and_changed_rows(spark):
    landed = spark.createDataFrame(
        [report("2025-01", "a", ("Gone", 9)), report("2025-01", "a", ("Owl", 5), ("Fox", 4), ("Fox", 3), ("New", 1), day=2),
         report("2025-01", "a", ("Owl", 5), ("Fox", 4), ("Fox", 3), ("New", 1), day=2), report("2025-02", "a")], schemas.USAGE_REPORTS)
    stored = spark.createDataFrame(
        [(i, n, "a", None if u is None else Decimal(u), rank, month, 5, AS_OF) for i, (n, u, rank, month) in enumerate(
            [("owl", "5", 1, "2025-01"), ("fox", None, 3, "2025-01"), ("gone", "9", 1, "2025-01"), (None, "1", 1, "2025-01"),
             ("owl", "7", 1, "2025-02")])], schemas.USAGE_STATS)
    parsed = reports.explode_rows(landed)
    found = reconcile.reconcile_usage(landed, parsed, loads.report_versions(landed, parsed), stored).collect()
    assert Counter(tuple(r)[2:] for r in found) == Counter([
        ("fox", "changed", Decimal("3.0000"), 3, 5, 1), ("gone", "stale", None, None, None, 1),
        ("new", "missing", Decimal("1.0000"), 4, 5, 0)])


def test_a_fitted_forest_is_kept(spark, scratch, monkeypatch):
    from tests.test_model import _training

    data = _training(spark, 200)
    first = model.UsageForest(data, num_trees=3, store=scratch)
    scores = sorted(first.test_predictions().collect())

    def fit(*_):
        raise AssertionError("fitted again")

    monkeypatch.setattr(model.RandomForestRegressor, "fit", fit)
    assert sorted(model.UsageForest(data.repartition(3), num_trees=3, store=scratch).test_predictions().collect()) == scores
    for other in (model.UsageForest(data, num_trees=4, store=scratch), model.UsageForest(_training(spark, 201), num_trees=3, store=scratch)):
        with pytest.raises(AssertionError, match="fitted again"):
            other.fit()
