"""Licence notices: whole, changed, repeated and absent."""

from __future__ import annotations

from usagelens.llm.licenses import NOTICES, NoticeIndex, licensed_documents, with_licenses


def test_notices_and_their_places(spark):
    notice = "Released under the MIT License"
    texts = [None, "", "word", f"É. {notice}.", "licensed under the new GNU General Public License", f"{notice}. {notice}.",
             "released under the bridge", notice, notice]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 licenses")
    got = {r.doc_id: [(x.license, x.start, x.end) for x in r.licenses] for r in with_licenses(docs).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [("MIT", 3, 33)], 4: [("GPL", 0, 49)], 5: [("MIT", 0, 30), ("MIT", 32, 62)],
                   6: [], 7: [("MIT", 0, 30)], 8: [("MIT", 0, 30)]}
    assert with_licenses(docs.where("false")).count() == 0


def test_every_notice_of_a_folder_is_found(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    plain = docs.where("text rlike '(?i)(released|licensed) under (the (mit|apache|gnu)|cc by)'")
    found = licensed_documents(spark, sf001)
    assert sorted(r.doc_id for r in plain.collect()) == sorted(r.doc_id for r in found.select("doc_id").distinct().collect())


def test_full_texts_are_found_whole():
    index = NoticeIndex(NOTICES, 0.8)
    for name, text, *naming in NOTICES:
        if naming == ["Remote Network Interaction"]:
            continue  # its text stands in for that of a sibling
        words = text.split()
        changed = " ".join("changed" if i % 25 == 12 and len(words) > 100 else w for i, w in enumerate(words))
        for body in (text, changed):
            found = index.find(f"Before it. {body} And after it.")
            assert [x["license"] for x in found] == [name]
            assert found[0]["end"] - found[0]["start"] >= 0.95 * len(body.strip()) and found[0]["coverage"] > 0.9


def test_several_texts_in_one_document():
    whole = {text: name for name, text, *_ in reversed(NOTICES) if len(text) > 1000}
    whole |= {text: "GPL" for text, name in whole.items() if name == "AGPL"}
    found = NoticeIndex(NOTICES, 0.8).find("\n\n".join(whole))
    assert [x["license"] for x in found] == list(whole.values())


def test_the_words_that_name_a_licence_decide():
    index = NoticeIndex(NOTICES, 0.8)
    for text, names in (("Licensed under CC BY 4.0", ["CC-BY"]), ("Licensed under CC BY-SA 4.0", ["CC-BY-SA"]),
                        ("Licensed under CC BY-NC 4.0", ["CC-BY-NC"]), ("Licensed under CC BY-NC-SA 4.0", ["CC-BY-NC-SA"]),
                        ("Licensed under the Apache License 2.0", ["Apache-2.0"]), ("Licensed under the Apache License, Version 1.1", []),
                        ("licensed under the GNU Lesser General Public License", ["LGPL"]), ("Released under the EUPL License", [])):
        assert [x["license"] for x in index.find(f"Some text. {text}. More of it.")] == names
    assert [x["license"] for x in NoticeIndex([("X", "a notice of two items only")], 0.8).find("A notice of two items only")] == ["X"]
