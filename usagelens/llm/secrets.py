"""Finding secrets in texts, also where they are encoded.

A text is scanned for assignments of passwords and keys, access key ids and
long hexadecimal strings.  Then its encoded parts are unwrapped: percent and
Unicode escapes, base64, and compressed data inside base64.  Every layer that
appears joins a worklist and is scanned and unwrapped in turn, until nothing
new appears; a text seen before at the same place is not visited again.  What is found in a
layer is reported at the place in the original text that it was decoded from.
"""

from __future__ import annotations

import base64
import binascii
import codecs
import re
import zlib
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read

KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<kind:string,start:int,end:int,layers:int>>"

ASSIGNMENT = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ASSIGNED_CHARS = 8
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
HINTS = ("passw", "secret", "token", "apikey", "api_key")

PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4})+")
BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
#: What may follow a full line of wrapped base64: a line end, an indentation and the next line.
NEXT_LINE = re.compile(r"\r?\n[\x20\t]*([A-Za-z0-9+/_-]+={0,2}|={1,2})")
#: Compressed data is unpacked in pieces of this size, so that a few bytes can't fill a task's memory.
#: Each piece repeats half of the one before: what is up to half a piece long lies whole in one of them.
PIECE_BYTES = 64 << 20
#: Compressed bytes handed over at a time.
FED_BYTES = 1 << 16
PADDING = re.compile(rb"\0*")
#: How gzip and zlib data start.
PACKED = (b"\x1f\x8b", b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda")


def scan(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every secret that stands openly in ``text``."""
    lower = text.lower()
    if any(hint in lower for hint in HINTS):
        for m in ASSIGNMENT.finditer(text):
            if m.end(2) - m.start(2) >= ASSIGNED_CHARS:
                yield m.start(), 0, m.end()
    if "AKIA" in text:
        for m in ACCESS_KEY.finditer(text):
            yield m.start(), 1, m.end()
    for m in HEX.finditer(text):
        yield m.start(), 2, m.end()


class Layer:
    """A decoded text; ``first`` and ``last`` give each character's span in the original.

    ``part`` tells that it comes from a single line of wrapped base64.
    """

    def __init__(self, text: str, first: np.ndarray, last: np.ndarray, depth: int, part: bool = False):
        self.text, self.first, self.last, self.depth, self.part = text, first, last, depth, part


def _replace(layer: Layer, pattern: re.Pattern, width: int, decode: Callable[[str], str],
             units: Callable[[str], int]) -> Layer | None:
    """The layer with all runs of escapes decoded; an escape has ``width`` characters."""
    texts, firsts, lasts, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        try:
            plain = decode(m[0])
        except UnicodeError:
            continue
        ends = m.start() + width * np.cumsum([units(c) for c in plain])
        starts = np.concatenate([[m.start()], ends[:-1]])
        texts += [layer.text[at:m.start()], plain]
        firsts += [layer.first[at:m.start()], layer.first[starts]]
        lasts += [layer.last[at:m.start()], layer.last[ends - 1]]
        at = m.end()
    if not texts:
        return None
    return Layer("".join([*texts, layer.text[at:]]), np.concatenate([*firsts, layer.first[at:]]),
                 np.concatenate([*lasts, layer.last[at:]]), layer.depth + 1, layer.part)


def _unpack(data: bytes) -> Iterator[str]:
    """The text of gzip or zlib data with all its members, in overlapping pieces; bytes that are no text are replaced."""
    decode = codecs.getincrementaldecoder("utf-8")("replace").decode
    at, size, fresh, parts = 0, 0, 0, []
    while data.startswith(PACKED, at):
        stream = zlib.decompressobj(wbits=47)
        while not stream.eof:
            fed = data[at:at + FED_BYTES]
            try:
                plain = stream.decompress(fed, PIECE_BYTES - size)
            except zlib.error:
                break
            at += len(fed) - len(stream.unconsumed_tail) - len(stream.unused_data)
            if not plain and at == len(data):
                break
            parts.append(decode(plain))
            size, fresh = size + len(plain), fresh + len(plain)
            if size >= PIECE_BYTES:
                text = "".join(parts)
                yield text
                parts, size, fresh = [text[len(text) // 2:]], size - size // 2, 0
                del text
        if not stream.eof:
            break
        at = PADDING.match(data, at).end()
    if fresh:
        yield "".join([*parts, decode(b"", True)])


def _readable(data: bytes) -> str | None:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return None


def _blocks(text: str) -> Iterator[tuple[list[tuple[int, int]], bool]]:
    """The lines of each base64 block, and whether they are a single line of a wrapped block.

    All lines of a wrapped block are as long as its first, but for a shorter
    last one.  Each long line is also given alone, since lines of equal length
    may as well be separate values.
    """
    end = 0
    for m in BASE64.finditer(text):
        if m.start() >= end:
            lines, width = [m.span()], m.end() - m.start()
            while lines[-1][1] - lines[-1][0] == width and text[lines[-1][1] - 1] != "=":
                following = NEXT_LINE.match(text, lines[-1][1])
                if not following or following.end() - following.start(1) > width:
                    break
                lines.append(following.span(1))
            if len(lines) > 1:
                end = lines[-1][1]
                yield lines, False
        yield [m.span()], m.start() < end


def _decoded(layer: Layer, lines: list[tuple[int, int]], part: bool) -> Iterator[Layer | Iterator[Layer]]:
    """The text that the base64 in ``lines`` stands for, and the pieces of what is compressed in it."""
    body = "".join(layer.text[a:b] for a, b in lines).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        data = base64.b64decode(body[:len(body) - (len(body) % 4 == 1)] + "=" * (-len(body) % 4 % 3))
    except binascii.Error:
        return
    if data.startswith(PACKED):
        start, end = layer.first[lines[0][0]], layer.last[lines[-1][1] - 1]
        yield (Layer(piece, np.broadcast_to(start, len(piece)), np.broadcast_to(end, len(piece)), layer.depth + 2, part)
               for piece in _unpack(data))
    text = _readable(data)
    if text:  # a byte comes from two neighbouring characters
        at = np.concatenate([np.arange(a, b) for a, b in lines])
        ends = np.cumsum([len(c.encode()) for c in text])
        first = at[np.concatenate([[0], ends[:-1]]) * 4 // 3]
        last = at[np.minimum((ends - 1) * 4 // 3 + 1, len(at) - 1)]
        yield Layer(text, layer.first[first], layer.last[last], layer.depth + 1, part)


def _base64(layer: Layer) -> Iterator[Layer | Iterator[Layer]]:
    for lines, single in _blocks(layer.text):
        found = list(_decoded(layer, lines, layer.part or single))
        if not found and len(lines) > 2:  # the last line may be a word that follows the block
            found = _decoded(layer, lines[:-1], layer.part)
        yield from found


def unwrap(layer: Layer) -> Iterator[Layer | Iterator[Layer] | None]:
    """The layers directly below ``layer``; those of compressed data are made one by one."""
    if "%" in layer.text:
        yield _replace(layer, PERCENT, 3, lambda s: bytes.fromhex(s.replace("%", "")).decode(),
                       lambda c: len(c.encode()))
    if "\\u" in layer.text:
        yield _replace(layer, ESCAPE, 6, lambda s: bytes.fromhex(s.replace("\\u", "")).decode("utf-16-be"),
                       lambda c: 1 + (c > "￿"))
    yield from _base64(layer)


def encoded(text: str) -> bool:
    """Whether ``text`` may hold an encoded part."""
    return bool("%" in text and PERCENT.search(text) or "\\u" in text and ESCAPE.search(text) or BASE64.search(text))


def find(text: str | None) -> list[tuple[int, int, int, int]]:
    """Start, kind, end and number of layers removed, of every secret in ``text``; sorted."""
    if not text:
        return []
    found = {span: 0 for span in scan(text)}
    if encoded(text):
        cut: dict[tuple[int, int, int], int] = {}
        seen: dict[tuple[bytes, int, int, bool], int] = {}
        work: list[Layer | Iterator[Layer] | None] = [Layer(text, np.arange(len(text)), np.arange(1, len(text) + 1), 0)]
        while work:
            layer = work.pop()
            if isinstance(layer, Iterator):
                pieces, layer = layer, next(layer, None)
                if layer is not None:
                    work.append(pieces)
            if layer is None or not layer.text:
                continue
            digest = blake2b(layer.text.encode("utf-8", "surrogatepass"), digest_size=16).digest()
            place = digest, int(layer.first[0]), int(layer.last[-1]), layer.part
            if seen.get(place, layer.depth + 1) <= layer.depth:
                continue
            seen[place] = layer.depth
            spans = cut if layer.part else found
            for start, kind, end in scan(layer.text) if layer.depth else ():
                span = int(layer.first[start]), kind, int(layer.last[end - 1])
                spans[span] = min(spans.get(span, layer.depth), layer.depth)
            work += unwrap(layer)
        found |= _uncovered(cut, found)
    return sorted((*span, depth) for span, depth in found.items())


def _uncovered(cut: dict[tuple[int, int, int], int], found: dict[tuple[int, int, int], int]) -> dict[tuple[int, int, int], int]:
    """What was found in single lines of wrapped base64, without the parts of what was found in whole blocks."""
    reach, kept = [0] * len(KINDS), {}
    below = [(span[0], False, span) for span, depth in found.items() if depth]
    for _, single, span in sorted([*below, *((span[0], True, span) for span in cut)]) if cut else ():
        _, kind, end = span
        if not single:
            reach[kind] = max(reach[kind], end)
        elif end > reach[kind]:
            kept[span] = found.get(span, cut[span])
    return kept


def findings(texts: pa.Array) -> pa.Array:
    rows = [[{"kind": KINDS[kind], "start": start, "end": end, "layers": layers}
             for start, kind, end, layers in find(text)] for text in texts.to_pylist()]
    item = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("layers", pa.int32())])
    return pa.array(rows, pa.list_(item))


def masked(text: str | None, mask: str) -> str | None:
    """``text`` with every secret replaced by ``mask``; spans that touch or overlap become one."""
    parts, at, end = [], 0, -1
    for start, _, stop, _ in find(text):
        if start > end:
            if end >= 0:
                at = end
            parts += [text[at:start], mask]
        end = max(end, stop)
    return "".join([*parts, text[end:]]) if parts else text


def with_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Add to each row the secrets of its whole ``text``.

    The new column lists kind, start, end (code points, end exclusive) and how
    many layers were removed, 0 for what stands openly, ordered by start and
    then by kind: assign, access, hex.  A null or empty text gets an empty
    list.  Rows are kept as they are, repeated ones too, with all their
    columns; a column named like the new one is replaced.
    """
    return docs.withColumn(name, F.arrow_udf(findings, FINDINGS)(F.col("text").cast("string")))


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with the secrets of ``text`` replaced by ``mask``; texts without any stay as they are."""
    @F.arrow_udf("string")
    def replaced(texts: pa.Array) -> pa.Array:
        return pa.array([masked(text, mask) for text in texts.to_pylist()], pa.string())

    return docs.withColumn("text", replaced(F.col("text").cast("string")))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in every document of a folder.

    The counts and the digest cover what stands openly; ``spans`` also has
    what was found below encodings.
    """
    def line(items):
        return F.array_join(F.transform(items, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")

    def count(kind):
        return F.size(F.filter("plain", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")

    found = with_secrets(read(spark, folder, "documents").select("doc_id", "text"))
    plain = F.filter("secrets", lambda x: x.layers == 0)
    return (found.select("doc_id", "secrets", plain.alias("plain"))
            .select("doc_id", *map(count, KINDS), F.sha2(line("plain"), 256).alias("base_sha256"), line("secrets").alias("spans")))
