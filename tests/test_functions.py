"""Column functions: name keys, labels, viability and title case on hand-made values."""

from __future__ import annotations

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from usagelens.functions import generation_bucket, name_key, stat_tier, title_case, trend_direction, usage_tier
from usagelens.operators.usage import viability_score


def test_name_key_examples_and_laws(spark):
    names = ["Frost Owl", "frost-owl", "Mr. Tide", "  ", "", "Flabébé", "SIR. TOLLO ", "ho-oh"]
    df = spark.createDataFrame([(n,) for n in names], "n string").select("n", name_key("n").alias("k"))
    keys = {r.n: r.k for r in df.collect()}
    assert keys["Frost Owl"] == "frostowl" and keys["frost-owl"] == "frost-owl"
    assert keys["Mr. Tide"] == "mrtide" and keys["  "] == "" and keys[""] == ""
    assert keys["Flabébé"] == "flabb" and keys["SIR. TOLLO "] == "sirtollo"
    again = spark.createDataFrame([(k,) for k in keys.values()], "k string").select(name_key("k").alias("kk"))
    assert sorted(r.kk for r in again.collect()) == sorted(keys.values())


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_name_key_only_keeps_allowed_characters(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string").select(name_key("n").alias("k"))
    for r in df.collect():
        assert all(c in "abcdefghijklmnopqrstuvwxyz0123456789-" for c in r.k)


def test_thresholds_on_both_sides(spark):
    df = spark.createDataFrame([(19.9999, 599.0, 151, 0.5), (20.0, 600.0, 152, 0.5001), (0.9999, None, 906, -0.5001)],
                               "u double, t double, i long, d double")
    got = df.select(usage_tier(F.col("u")), stat_tier(F.col("t")), generation_bucket(F.col("i")),
                    trend_direction(F.col("d"))).collect()
    assert [tuple(r) for r in got] == [("A-Tier", "High", 1, "Stable"), ("S-Tier", "Legendary", 2, "Rising"),
                                       ("D-Tier", "Very Low", 9, "Falling")]


def test_viability_is_exact_and_unclamped(spark):
    rows = [(2, Decimal("20.0000")), (21, Decimal("4.9999")), (756, Decimal("0.0000")), (4, Decimal("10.5000")),
            (None, Decimal("1.0000"))]
    df = spark.createDataFrame(rows, "r int, u decimal(8,4)")
    got = [r.v for r in df.select(viability_score(F.col("r"), F.col("u")).alias("v")).collect()]
    assert got == [43.4, 27.2, -196.8, 36.15, None]


def test_title_case(spark):
    df = spark.createDataFrame([("ho-oh",), ("mr. tide",), ("FROST OWL",), (None,)], "n string")
    assert [r.t for r in df.select(title_case(F.col("n")).alias("t")).collect()] == [
        "Ho-Oh", "Mr. Tide", "Frost Owl", None]
