"""The streams end in the batch result whatever the arrival order, and survive restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from usagelens.operators import loads
from usagelens.sources.tables import Warehouse
from usagelens.streaming import usage as stream_usage

AS_OF = dt.datetime(2026, 2, 1)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def _land(df, folder, parts, newest_first=True):
    """Write ``df`` as ``parts`` files under ``folder``, newest fetches in the earliest files."""
    order = F.col("fetched_at").desc() if newest_first else F.col("fetched_at")
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order)))
    for b in range(1, parts + 1):
        ordered.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part-{b:03d}"))


def test_usage_stream_equals_batch_in_any_order(spark, sf001, scratch):
    wh = Warehouse(spark, sf001)
    landing = os.path.join(scratch, "landing")
    src = wh.usage_reports
    state, ckpt = os.path.join(scratch, "state"), os.path.join(scratch, "ckpt")
    # Stop after two files have landed, then land the rest and resume from the checkpoint.
    first, rest = os.path.join(landing, "first"), os.path.join(landing, "rest")
    _land(src, first, 2, newest_first=True)
    stream_usage.stream_usage_reports(spark, f"{first}/*", wh.usage_stats, state, ckpt, AS_OF,
                                      max_files_per_trigger=1)
    _land(src, rest, 3, newest_first=False)
    for name in sorted(os.listdir(rest)):
        os.rename(os.path.join(rest, name), os.path.join(first, f"late-{name}"))
    got = stream_usage.stream_usage_reports(spark, f"{first}/*", wh.usage_stats, state, ckpt, AS_OF,
                                            max_files_per_trigger=1)
    expected = loads.upsert_usage(wh.usage_stats, src, AS_OF)
    cols = ["entity_name", "format", "month_year", "usage_percentage", "rank_position", "raw_count", "created_at"]
    assert bag(got.select(cols)) == bag(expected.select(cols))
    # Old keys keep their ids and no key has two ids.
    assert got.select("id").distinct().count() == got.count()
    key_ids = ["id", "entity_name", "format", "month_year"]
    assert not (bag(wh.usage_stats.select(key_ids)) - bag(got.select(key_ids)))
