"""Packing token streams into sequences of a fixed width.

Documents keep their order: the tokens of the documents of one input
partition form one stream, and the packer chooses where to cut it.  A cut is
free between documents, cheap after a sentence and dear inside one; a
sequence that ends early pays for its padding.  Dynamic programming over the
possible cuts finds the cheapest way, with a monotone queue giving the best
earlier cut in constant time.
"""

from __future__ import annotations

import os
import zlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from usagelens.llm.common import read, slices

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SENTENCE_ENDS = (".", "!", "?", "...", "!!", ".\"")
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


@dataclass(frozen=True)
class Packing:
    """What a sequence may hold and what cuts cost, in tokens of padding."""

    width: int = 2048
    sentence_cut: float = 2.0
    inner_cut: float = 24.0
    #: Without a sentence end for so many tokens, a cut inside the sentence is considered.
    stride: int = 64
    #: Tokens that are cut at once; what does not fill a sequence joins the next tokens.
    block: int = 1 << 19


class WordIds(dict):
    """Token ids by word, as unsigned little-endian 32-bit integers.

    The tokenizer never joins characters across white space, so the ids of a
    text are those of its words.  The table is emptied when it holds
    ``most`` words.
    """

    def __init__(self, path: str, most: int = 600_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        self.whole = Tokenizer.from_file(path)
        self.plain = Tokenizer(self.whole.model)
        self.plain.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.most = most

    def _ids(self, tokenizer, text: str) -> bytes:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1] in ",.!" and word[:-1].isalpha() and is_normalized("NFC", word):
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and "Σ" not in word and is_normalized("NFC", word):
            lower = word.lower()
            ids = self._ids(self.plain, word) if lower == word else self[lower]
        else:
            ids = self._ids(self.whole, word)
        self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        if any(c in text for c in "\x1c\x1d\x1e\x1f"):  # Python splits there, the tokenizer does not
            return np.frombuffer(self._ids(self.whole, text), "<u4")
        if len(self) > self.most:
            self.clear()
        return np.frombuffer(b"".join(map(self.__getitem__, text.split())), "<u4")


def choose_cuts(places: list[int], prices: list[float], width: int, end: int | None = None) -> list[int]:
    """The cheapest cuts of a stream that starts at 0.

    ``places`` ascend, at most ``width`` apart, and ``prices`` are what a cut
    there costs.  The last cut is ``end``, or, if that is None, whichever of
    the last ``width`` places is cheapest to reach.
    """
    best, cost = [-1] * len(places), [0.0] * len(places)
    queue = deque([(0.0, 0, -1)])  # cost up to a cut plus its place; the place; its index
    for i, at in enumerate(places):
        while queue[0][1] < at - width:
            queue.popleft()
        value, _, best[i] = queue[0]
        cost[i] = value + width - at + prices[i]
        value = cost[i] + at
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, at, i))
    last = len(places) - 1
    if end is None:
        last = min((i for i in range(len(places)) if places[i] >= places[-1] - width), key=lambda i: cost[i])
    cuts = []
    while last >= 0:
        cuts.append(places[last])
        last = best[last]
    return cuts[::-1]


def _cuts(docs: list[tuple], stops: np.ndarray, rule: Packing, final: bool) -> list[int]:
    """Cuts of the stream made of ``docs``, whose items hold an id, token ids and the tokens already packed."""
    left = [ids[done:] for _, ids, done in docs]
    stream, ends = np.concatenate(left), np.cumsum([len(x) for x in left])
    sentence = np.flatnonzero(np.isin(stream, stops)) + 1
    known = np.union1d(sentence, ends)
    gaps = np.diff(known, prepend=0)
    extra = [np.arange(p - g + rule.stride, p, rule.stride)
             for p, g in zip(known[gaps > rule.stride], gaps[gaps > rule.stride], strict=True)]
    places = np.union1d(known, np.concatenate(extra)) if extra else known
    prices = np.full(len(places), rule.inner_cut)
    prices[np.searchsorted(places, sentence)] = rule.sentence_cut
    prices[np.searchsorted(places, ends)] = 0
    return choose_cuts(places.tolist(), prices.tolist(), rule.width, int(ends[-1]) if final else None)


def pack_partition(texts: Iterator[tuple], path: str, rule: Packing, partition: int) -> Iterator[tuple]:
    """Pieces of the (id, text) pairs of one partition, in order; each with its token ids at the end."""
    words = WordIds(path)
    stops = np.array([i for s in SENTENCE_ENDS if (i := words.whole.token_to_id(f"{s}</w>")) is not None])
    waiting: list[tuple] = []
    held, sequence = 0, partition << 40

    def packed(final: bool) -> Iterator[tuple]:
        nonlocal waiting, held, sequence
        cuts, k, at, start = _cuts(waiting, stops, rule, final), 0, 0, 0
        rest = []
        for doc, ids, done in waiting:
            while done < len(ids) and k < len(cuts):
                length = min(len(ids) - done, cuts[k] - at)
                piece = ids[done:done + length]
                yield doc, done, length, zlib.crc32(piece), len(ids), sequence, at - start, piece
                done, at = done + length, at + length
                if at == cuts[k]:
                    k, start, sequence = k + 1, at, sequence + 1
            if done < len(ids):
                rest.append((doc, ids, done))
        waiting, held = rest, sum(len(ids) - done for _, ids, done in rest)

    for doc, text in texts:
        ids = np.append(words.encode(text or ""), np.uint32(END_OF_DOCUMENT)).astype("<u4")
        waiting.append((doc, ids, 0))
        held += len(ids)
        if held >= rule.block:
            yield from packed(final=False)
    if waiting:
        yield from packed(final=True)


def pack(docs: DataFrame, tokenizer: str, rule: Packing = Packing(), with_ids: bool = True) -> DataFrame:
    """Pack the texts of ``docs`` (doc_id, text) into sequences of at most ``rule.width`` tokens.

    Returns one row per piece: the document, the piece's place and length in
    it, the CRC-32 of its ids, the document's tokens with the closing id, the
    sequence and the piece's offset there, and with ``with_ids`` the ids.
    Offsets leave no gap; every token lies in exactly one piece.

    A null text counts as empty and packs as its closing id alone.  Repeated
    rows and repeated or null ids are packed once per row.  Other columns are
    ignored.  An empty table gives no rows.  Each task packs its own
    partition as a stream, so nothing is shuffled and memory is bounded by
    ``rule.block`` tokens and the longest document.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((doc, text) for part in slices(batches, "text")
                 for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True))
        rows: list[tuple] = []
        for row in pack_partition(texts, tokenizer, rule, TaskContext.get().partitionId()):
            rows.append(row if with_ids else row[:-1])
            if len(rows) == 4096:
                yield _batch(rows)
                rows = []
        if rows:
            yield _batch(rows)

    return (docs.selectExpr("cast(doc_id as long) doc_id", "cast(text as string) text")
            .mapInArrow(run, PIECES + (", ids array<int>" if with_ids else "")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    names = [c.split()[0] for c in PIECES.split(", ")]
    columns = list(zip(*rows, strict=True))
    arrays = [pa.array(c, pa.int64()) for c in columns[:7]]
    if len(columns) == 8:
        sizes = np.cumsum([0, *map(len, columns[7])]).astype(np.int32)
        arrays.append(pa.ListArray.from_arrays(sizes, pa.array(np.concatenate(columns[7]).astype(np.int32))))
        names.append("ids")
    return pa.RecordBatch.from_arrays(arrays, names=names)


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a folder, packed into sequences of 2048 tokens."""
    return pack(read(spark, folder, "documents"), default_tokenizer(), with_ids=False)
