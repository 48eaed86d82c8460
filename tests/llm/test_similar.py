"""Similarity join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np

from usagelens.llm.similar import JoinRule, commonness, shared_shingles, similar_groups, with_sets


def shingles(text):
    lower = (text or "").translate({i: i + 32 for i in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()


def expected(rows):
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    return sorted((doc, len(s), min(d for (d, _), h in zip(rows, group, strict=True) if h == g))
                  for (doc, _), s, g in zip(rows, sets, group, strict=True))


def test_groups_match_all_pairs(spark):
    rng = random.Random(1)
    rows = [(1, None), (2, ""), (3, " \n"), (4, "one two"), (5, "ONE\ttwo"), (6, "one two three"), (7, "É é"), (8, "é é")]
    for _ in range(12):
        base = [f"w{rng.randint(0, 300)}" for _ in range(rng.choice([6, 40, 200]))]
        for _ in range(rng.randint(1, 8)):
            copy = [w if rng.random() > 0.02 else "changed" for w in base]
            rows.append((len(rows) + 1, " ".join(copy)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], "doc_id long, text string, size string, node int")
    assert sorted(map(tuple, similar_groups(docs).collect())) == expected(rows)


def test_no_documents_give_no_groups(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_shingles_shared_by_sets_of_unlike_sizes_are_not_kept(spark):
    def words(letter, n):
        return " ".join(f"{letter}{i}" for i in range(n))

    def kept(*texts):
        sets = with_sets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
        return [table.select("node").distinct().count() for table in shared_shingles(sets, JoinRule())]

    quote, body = words("a", 60), words("b", 400)
    assert kept(quote, f"{quote} {body}", f"{body} {words('c', 3000)}") == [0, 0]
    assert kept(quote, f"{quote} more") == [2, 2]


def test_common_shingles_stand_out_among_many_rare_ones():
    rare, common = commonness(np.array([1040, 1300], np.uint32))
    assert 0 < rare < common


def test_packed_texts_take_less_room_than_their_sets(spark):
    text = " ".join(f"word{i % 97} of{i % 89}" for i in range(400))
    row = with_sets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert 0 < 2 * len(row.text) < 8 * row.size


def test_shingles_of_two_sets_that_come_too_late_for_a_link_are_not_kept(spark):
    body = " ".join(f"a{i}" for i in range(174))
    texts = [(k, f"{body} " + " ".join(f"{letter}{i}" for i in range(30))) for k, letter in enumerate("bc")]
    sets = with_sets(spark.createDataFrame(texts, "doc_id long, text string"))
    assert shared_shingles(sets, JoinRule())[0].count() == 0
