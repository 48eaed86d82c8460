"""Formatting conversations for training, with a mask of what the model learns to write.

The format marks every turn with control strings.  Where a text holds such a
string itself, it gets a backslash after its first character, or one more, so
that the text can't end its turn and can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame

from usagelens.llm.templates import compile_template

TEMPLATE = ("{% for turn in turns %}"
            "{% if turn.role == 'user' %}[INST]{{ turn.text | escape }}[/INST]"
            "{% elif turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}</s>"
            "{% else %}[ROLE]{{ turn.role | escape }}[TEXT]{{ turn.text | escape }}[/TEXT]{% endif %}"
            "{% endfor %}")
CONTROL = re.compile(r"(?:\[\\*(?=(?:/?INST|ROLE|/?TEXT)\])|<\\*(?=/s>))")
ESCAPED = re.compile(r"(?:(\[\\*)\\(?=(?:/?INST|ROLE|/?TEXT)\])|(<\\*)\\(?=/s>))")
TURN = re.compile(r"\[INST\](?P<user>.*?)\[/INST\]|\[ROLE\](?P<role>.*?)\[TEXT\](?P<text>.*?)\[/TEXT\]"
                  r"|(?P<assistant>.*?)</s>", re.S)
FORMATTED = "conv_id long, formatted string, generated array<struct<start:int,end:int>>"


def escape(text: str | None) -> str:
    return CONTROL.sub(lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    return ESCAPED.sub(lambda m: m[1] or m[2], text)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    for m in TURN.finditer(formatted):
        role = "user" if m["user"] is not None else "assistant" if m["assistant"] is not None else unescape(m["role"])
        yield role, unescape(next(m[k] for k in ("user", "assistant", "text") if m[k] is not None))


def format_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Format every conversation of ``conversations`` (conv_id, turn, role, text) as one text.

    Returns conv_id, the text, and the spans that the model learns to write
    (code points, end exclusive).  Turns come by ``turn``, null first; rows
    that share one, such as repeated rows, are all kept, by role and text.  A
    null role or text counts as empty.  Rows without conv_id make one
    conversation.  Other columns are ignored; an empty table gives no rows.
    A task holds one conversation at a time.
    """
    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        write = compile_template(template, {"escape": escape})
        turns = (row for batch in batches for row in zip(*batch.to_pydict().values(), strict=True))
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        rows: list[tuple] = []
        held = 0

        def batch() -> pa.RecordBatch:
            ids, texts, spans = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, pa.list_(kind))],
                names=["conv_id", "formatted", "generated"])

        for conv, own in groupby(turns, key=lambda row: row[0]):
            out = write(turns=[{"role": role, "text": text} for _, _, role, text in own])
            rows.append((conv, "".join(out.parts), [{"start": a, "end": b} for a, b in out.spans]))
            held += out.length
            if held > 1 << 22:
                yield batch()
                rows, held = [], 0
        if rows:
            yield batch()

    return (conversations.selectExpr("cast(conv_id as long) conv_id", "turn", "cast(role as string) role",
                                     "cast(text as string) text")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(render, FORMATTED))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest their turns and what is learnt."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv, text, spans in zip(*batch.to_pydict().values(), strict=True):
                turns = list(read_turns(text))
                learnt = "".join(unescape(text[s["start"]:s["end"]]) for s in spans)
                said = "".join(f"{role}\n{words}\n" for role, words in turns)
                rows.append({"conv_id": conv, "n_turns": len(turns),
                             "turns_sha256": hashlib.sha256(said.encode()).hexdigest(), "loss_chars": len(learnt),
                             "loss_sha256": hashlib.sha256(learnt.encode()).hexdigest(), "formatted_chars": len(text)})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())]))

    return formatted.mapInArrow(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                        "loss_sha256 string, formatted_chars long")
