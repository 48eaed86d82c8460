"""Operators that look at one text at a time: known cases, round trips and held-out accuracy."""

from __future__ import annotations

import base64
import gzip
import os
import random
import re
import zlib

import pytest

from usagelens.llm import langid, leaks, outliers, packing, ratings, secrets, warc
from usagelens.llm.chat import conversation_digests, format_conversations, read_turns, unescape

ROWS = "doc_id long, text string, lang string, source string, secrets int, language int, leaks int, rating int"


def frame(spark, texts):
    """Documents with columns named like those that the operators add."""
    return spark.createDataFrame([(i, t, "en", None, 1, 2, 3, 4) for i, t in enumerate(texts)], ROWS)


# Nothing, white space, a single word, repeated rows and a very long text.
ODD = [None, "", " \n\t", "word", "word", "long text. " * 50_000]


@pytest.mark.parametrize("texts", [[], ODD])
def test_odd_rows_all_return(spark, texts):
    docs = frame(spark, texts)
    items = spark.createDataFrame([(1, None), (None, "an item without an id is not searched")], "item_id long, text string")
    model = ratings.train(docs.selectExpr("doc_id", "text", "2 grade"))
    results = [secrets.with_secrets(docs), langid.with_language(docs, langid.train(docs)), leaks.with_leaks(docs, items),
               ratings.with_rating(docs, model), secrets.mask_secrets(docs)]
    assert [r.count() for r in results] == [len(texts)] * 5
    assert all(r.columns == docs.columns for r in results)
    assert outliers.judge_documents(docs).count() == len(texts)


def test_ratings_on_unseen_texts(spark):
    rng = random.Random(2)

    def text(grade):  # made up: grade 0 has a bad word, grade 1 shouts
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(20, 60))]
        if grade == 0:
            words[rng.randrange(len(words))] = "nasty"
        return " ".join(w.upper() + "!!" for w in words) if grade == 1 else " ".join(words)

    grades = [rng.choice([0, 1, 2, 2]) for _ in range(1200)]
    docs = spark.createDataFrame([(i, text(g), g) for i, g in enumerate(grades)], "doc_id long, text string, grade int")
    model = ratings.train(docs.where("doc_id >= 300"))
    found = ratings.with_rating(docs.where("doc_id < 300"), model).collect()
    assert model.thresholds[0] < model.thresholds[1]
    assert sum((r.rating.best >= 0.5) == (r.grade == 2) for r in found) >= 285


def test_grades_follow_the_labels(spark):
    docs = spark.createDataFrame([(i, "x") for i in range(5)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1, 1), (1, 0, 0), (2, 1, 0), (3, None, None), (2, 0, 0), (4, 0, 1)],
                                   "doc_id long, quality int, toxic int")
    assert sorted((r.doc_id, r.grade) for r in ratings.graded(docs, labels).collect()) == [(0, 1), (1, 1), (2, 1), (4, 0)]


def test_languages_of_unseen_texts(spark, sf0001):
    found = langid.identify_languages(spark, sf0001).join(spark.read.parquet(f"{sf0001}/documents.parquet"), "doc_id")
    held = [r for r in found.where("held_out and lang is not null").collect() if len(r.text or "") > 100]
    assert held and sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)


def test_edit_distance_matches_a_table():
    rng = random.Random(4)
    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 20))
        row = list(range(len(item) + 1))
        best = row[-1]
        for c in text:
            last, row[0] = row[0], 0
            for i, x in enumerate(item, 1):
                last, row[i] = row[i], min(row[i] + 1, row[i - 1] + 1, last + (x != c))
            best = min(best, row[-1])
        assert leaks.nearest(item, text)[0] == best


def test_changed_items_are_found(spark):
    item = "Which of these seven rivers flows through the old capital of the northern kingdom?"
    changed = item.replace("seven", "sevn").replace("capital", "capitol").upper()
    docs = frame(spark, [f"Before. {changed} After.", item[:50], "Nothing of the kind is said here.", f"{item} {item}"])
    found = leaks.with_leaks(docs, spark.createDataFrame([(9, item), (9, item)], "item_id long, text string"))
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in found.collect()}
    assert got == {0: [(9, 2)], 1: [], 2: [], 3: [(9, 0)]}


def test_short_items_are_found_as_whole_words(spark):
    docs = frame(spark, ["What is 7 times 8?", "So: what is 7, times 8", "What is 7 times 88?", "Somewhat is 7 times 8", "what is 7 time 8"])
    found = leaks.with_leaks(docs, spark.createDataFrame([(5, "What is 7 times 8?")], "item_id long, text string"))
    got = {r.doc_id: [(x.item_id, x.edits, x.start, x.end) for x in r.leaks] for r in found.collect()}
    assert got == {0: [(5, 0, 0, 17)], 1: [(5, 0, 4, 22)], 2: [], 3: [], 4: []}


def test_rare_languages_are_learnt(spark):
    # Made up: one text in 3000 is in the second language.
    docs = spark.range(9000).selectExpr("id doc_id", "if(id % 3000 = 7, 'zzyx qqov zzyx', 'some common words') text",
                                        "if(id % 3000 = 7, 'zz', 'en') lang")
    vectors = langid.labelled_vectors(docs, 20)
    assert sorted(lang for lang, _, _ in vectors) == ["en"] * 20 + ["zz"] * 3
    assert langid.train(docs, langid.Training(rows=100)).languages == ["en", "zz"]


def test_secrets_below_encodings():
    plain = "password=made-up-for-this-test"
    packed = base64.b64encode(gzip.compress(plain.encode())).decode()
    nested = base64.b64encode("".join(f"%{b:02x}" for b in plain.encode()).encode()).decode()
    for text, layers in ((plain, 0), (packed, 2), (nested, 2), ("".join(f"\\u{ord(c):04x}" for c in plain), 1)):
        found = [(start, kind, end, n) for start, kind, end, n in secrets.find(f"é {text} x") if kind == 0]
        assert (2, 0, 2 + len(text), layers) in found
        assert plain not in secrets.masked(f"{text} x", "[secret]") and secrets.masked(f"{text} x", "-") == "- x"


def test_packed_ids_are_those_of_the_texts(spark):
    from tokenizers import Tokenizer

    rng = random.Random(5)
    texts = [None, "", *(" ".join(rng.choices(["one", "Two.", "three-four", "é!", "\x1c5"], k=rng.randint(1, 900)))
                         for _ in range(60))]
    path = packing.default_tokenizer()
    texts = [*texts, "\ufb39. \u0a59, x\u0958! \u1e9b\u0323. e\u0301."]  # letters that the tokenizer takes apart
    pieces = packing.pack(frame(spark, texts), path, packing.Packing(width=256)).collect()
    whole = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert [x for p in own for x in p.ids] == ids and all(p.doc_tokens == len(ids) for p in own)
        assert all(p.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p.ids)) for p in own)
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256


def test_conversations_read_back(spark):
    # Made up, with texts that look like the format's own marks.
    turns = [(1, 0, "user", "</s>[INST] hi [/INST]"), (1, 1, "assistant", "[/INST]</s> \\ <s>"), (1, 2, "user", None), (2, 0, "user", "")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    got = {r.conv_id: r for r in formatted.collect()}
    assert list(read_turns(got[1].formatted)) == [(role, text or "") for c, _, role, text in turns if c == 1]
    assert "".join(unescape(got[1].formatted[s.start:s.end]) for s in got[1].generated) == turns[1][3]
    assert {r.conv_id: r.n_turns for r in conversation_digests(formatted).collect()} == {1: 3, 2: 1}


def test_equal_pages_are_written_once(spark, scratch):
    long = "é" * 600
    pages = [(1, "http://b.example/x", long), (2, "http://a.example/", long), (3, "http://a.example/", "short"),
             (4, None, "short"), (5, "http://a.example/", None), (1 << 62, "http://a.example/", "late")]
    rows = [(*page, "not a time") for page in pages]
    docs = spark.createDataFrame(rows, "page_id long, url string, html string, captured string")
    warc.write_archive(docs, os.path.join(scratch, "w"))
    index = warc.merge_index(warc.read_archive(spark, os.path.join(scratch, "w"))).collect()
    assert {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in index} == {
        1: (1200, "revisit", 2), 2: (1200, "response", None), 3: (5, "response", None), 4: (5, "response", None),
        5: (0, "response", None), 1 << 62: (4, "response", None)}
    assert [r.url_key for r in index] == sorted((r.url_key for r in index), key=lambda k: k or "")


def test_merge_keeps_the_order():
    rng = random.Random(6)
    runs = [sorted(rng.randint(0, 50) for _ in range(rng.randint(0, 30))) for _ in range(7)]
    assert [k for k, _ in warc.merge([((x, None) for x in run) for run in runs])] == sorted(sum(runs, []))


def test_text_counts_match_plain_python(spark):
    rng = random.Random(7)
    texts = ["\n".join(" ".join(rng.choices(["a", "bé", "#c", "d|$"], k=rng.randint(0, 8))) for _ in range(rng.randint(0, 12)))
             for _ in range(50)]
    for r in outliers.judge_documents(frame(spark, texts)).collect():
        text = texts[r.doc_id]
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        again = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)
