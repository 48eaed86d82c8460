"""Finding benchmark items in documents, also where some characters differ.

An item of a test set that may differ in ``k`` places is split into ``k + 1``
pieces; by the pigeonhole principle a copy has at least one piece unchanged.
An automaton finds the pieces in a text, and around each hit the smallest edit
distance to the whole item is worked out with bit-parallel arithmetic.  Case,
punctuation and white space are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read

WORDS = re.compile(r"\w+")
LEAKS = "array<struct<item_id:long,edits:int,start:int,end:int>>"


@dataclass(frozen=True)
class LeakRule:
    """What counts as a copy of an item."""

    #: Edits for each character of the item.
    error_rate: float = 0.05
    #: Shorter items must be found as whole words without any edit.
    least_chars: int = 24
    #: Items are searched in blocks of so many characters, each in one pass over the texts.
    block_chars: int = 16 << 20


def plain(text: str) -> str:
    """Lower-case ``text`` without changing its length."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)


def nearest(item: str, text: str) -> tuple[int, int]:
    """The smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    One bit for each character of the item holds how the distance changes
    from row to row; a character of the text updates all rows at once.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    mask, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, distance = mask, 0, len(item)
    best = distance, 0
    for at, c in enumerate(text, 1):
        equal = places.get(c, 0)
        across = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (mask & ~(across | up)), up & across
        distance += bool(rise & top) - bool(fall & top)
        if distance < best[0]:
            best = distance, at
        rise, fall = (rise << 1) & mask, (fall << 1) & mask
        equal |= down
        up, down = fall | (mask & ~(equal | rise)), rise & equal
    return best


class ItemIndex:
    """The pieces of a block of items in an automaton."""

    def __init__(self, items: list[tuple[int, str]], rule: LeakRule):
        self.items, self.rule, self.automaton = items, rule, None

    def budget(self, item: str) -> int:
        return int(len(item) * self.rule.error_rate) if len(item) >= self.rule.least_chars else 0

    def build(self) -> None:
        import ahocorasick

        pieces: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(self.items):
            parts = self.budget(item) + 1
            cuts = [len(item) * i // parts for i in range(parts + 1)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(item[start:end], []).append((n, start))
        self.automaton = ahocorasick.Automaton()
        for piece, owners in pieces.items():
            self.automaton.add_word(piece, (len(piece), owners))
        self.automaton.make_automaton()

    def find(self, text: str | None) -> list[dict]:
        """The items that ``text`` holds, each where it fits best first."""
        if not text or not self.items:
            return []
        if self.automaton is None:
            self.build()
        lower = plain(text)
        joined = " ".join(WORDS.findall(lower))
        found: dict[int, tuple[int, int]] = {}
        tried: set[tuple[int, int]] = set()
        for last, (size, owners) in self.automaton.iter(joined):
            for n, offset in owners:
                start, item = last + 1 - size - offset, self.items[n][1]
                if (n, start) in tried or found.get(n, (1,))[0] == 0:
                    continue
                tried.add((n, start))
                if len(item) < self.rule.least_chars:
                    if joined[start - 1:start] in ("", " ") and joined[last + 1:last + 2] in ("", " "):
                        found[n] = 0, last + 1
                    continue
                edits = self.budget(item)
                low = max(0, start - edits)
                distance, end = nearest(item, joined[low:start + len(item) + edits])
                if distance <= edits and distance < found.get(n, (edits + 1,))[0]:
                    found[n] = distance, low + end
        if not found:
            return []
        ends, at = [], 0  # of the words, in the joined text and in the original
        for m in WORDS.finditer(lower):
            at += len(m[0]) + 1
            ends.append((at - 1, m.start(), m.end()))
        return [self._place(n, edits, end, ends) for n, (edits, end) in sorted(found.items())]

    def _place(self, n: int, edits: int, end: int, ends: list[tuple[int, int, int]]) -> dict:
        item_id, item = self.items[n]
        start = max(0, end - len(item))
        inside = [(a, b) for at, a, b in ends if at > start and at - (b - a) < end]
        return {"item_id": item_id, "edits": edits, "start": inside[0][0], "end": inside[-1][1]}


def item_blocks(items: DataFrame, rule: LeakRule) -> Iterator[list[tuple[int, str]]]:
    """Ids and plain texts of ``items`` (item_id, text), in blocks."""
    block, held = [], 0
    for row in items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).distinct().toLocalIterator():
        text = " ".join(WORDS.findall(plain(row.text or "")))
        if row.item_id is None or not text:
            continue
        block.append((row.item_id, text))
        held += len(text)
        if held >= rule.block_chars:
            yield sorted(block)
            block, held = [], 0
    if block:
        yield sorted(block)


def with_leaks(docs: DataFrame, items: DataFrame, rule: LeakRule = LeakRule(), name: str = "leaks") -> DataFrame:
    """Add to each row of ``docs`` the items that its whole ``text`` holds.

    An item is listed once per row, where it fits with the fewest edits, with
    its place in the text in code points: the words that the copy touches.  A
    null or empty text holds nothing.  Items without id or text are
    not searched; those shorter than ``rule.least_chars`` must be there word
    for word.  All rows and columns are kept; a column named like the new one
    is replaced.
    """
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("edits", pa.int32()), ("start", pa.int32()),
                               ("end", pa.int32())]))

    def search(block: list[tuple[int, str]]) -> Column:
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(block, rule))

        def find(texts: pa.Array) -> pa.Array:
            return pa.array([index.value.find(text) for text in texts.to_pylist()], kind)

        return F.arrow_udf(find, LEAKS)(F.col("text").cast("string"))

    return docs.withColumn(name, F.concat(F.array().cast(LEAKS), *map(search, item_blocks(items, rule))))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of a folder, with the number of edits and the place."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = with_leaks(docs, read(spark, folder, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
