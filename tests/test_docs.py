"""Entity documents: decoding, whole-document validation, winners, merges and child replacement."""

from __future__ import annotations

import datetime as dt
import json

from usagelens import schemas
from usagelens.operators import loads

T0 = dt.datetime(2025, 12, 1, 8, 0, 0)
AS_OF = dt.datetime(2026, 2, 1)
URL = "https://catalog.example.net/api/v2"


def body(eid, name="emberfox", **changes):
    """A made-up entity document in the landed JSON shape."""
    doc = {
        "id": eid, "name": name, "height": 6, "weight": 85, "base_experience": 62, "order": eid,
        "is_default": True,
        "types": [{"slot": 1, "type": {"name": "fire", "url": f"{URL}/type/10/"}}],
        "stats": [{"base_stat": 40 + i, "effort": 0, "stat": {"name": s, "url": f"{URL}/stat/{i}/"}}
                  for i, s in enumerate(["hp", "attack", "defense", "special-attack", "special-defense", "speed"])],
        "abilities": [{"ability": {"name": "blaze", "url": f"{URL}/ability/66/"}, "is_hidden": False, "slot": 1}],
        "moves": [{"move": {"name": "scratch", "url": f"{URL}/move/10/"}}],
    }
    for k, v in changes.items():
        if v is ...:
            doc.pop(k)
        else:
            doc[k] = v
    return json.dumps(doc)


def rows(spark, items):
    return spark.createDataFrame([(f"{URL}/entity/{e}/", e, t, b) for e, t, b in items], schemas.ENTITY_DOCS)


def test_merge_entities_rules(spark):
    created = dt.datetime(2024, 1, 1)
    old = spark.createDataFrame([(1, "emberfox", 6, 85, 62, 1, True, created),
                                 (2, "husk", 3, 30, 10, 2, True, created)], schemas.ENTITIES)
    header = spark.createDataFrame(
        [(1, "emberfox", None, 90, None, 1, False, T0), (1, "stale", 1, 1, 1, 1, True, T0 - dt.timedelta(days=9)),
         (3, "newbie", 5, 5, 5, 3, True, T0)],
        "id bigint, name string, height int, weight int, base_experience int, order_id int, "
        "is_default boolean, fetched_at timestamp_ntz")
    merged = {r.id: r for r in loads.merge_entities(old, header, AS_OF).collect()}
    assert merged[1].height is None and merged[1].weight == 90 and merged[1].is_default is False
    assert merged[1].created_at == created                     # first load time kept
    assert merged[2].name == "husk" and merged[3].created_at == AS_OF
    again = loads.merge_entities(spark.createDataFrame(list(merged.values()), schemas.ENTITIES), header, AS_OF)
    assert sorted(again.collect()) == sorted(merged.values())
