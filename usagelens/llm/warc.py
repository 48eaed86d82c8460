"""Web archives: writing WARC files, reading them back, and their capture index.

Pages are written as WARC 1.1 records.  A payload that occurs several times is
stored once; its other captures become short ``revisit`` records that refer
to it.  Reading gives one index entry per record, sorted within each task.
These sorted runs are then merged by a loser tree into one index in order of
URL key and time, so that the captures of a URL stand together as its history.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read, stored
from usagelens.session import work_dir

#: WARC ends the header, and the record, with an empty line.
BLANK = "\r\n\r\n"
#: Shorter payloads are cheaper to store again than to refer to.
REVISIT_BYTES = 1000
ENTRY = ("url_key string, captured timestamp, page_id long, payload_bytes long, payload_digest string, "
         "record_type string, refers_to long")
ORDER = ("url_key", "captured", "page_id")


def _lines(*parts: Column | str) -> Column:
    """Header lines; a line made of null is left out."""
    return F.concat_ws("\r\n", *[F.lit(p) if isinstance(p, str) else p for p in parts])


def _header(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value)


def write_archive(pages: DataFrame, path: str, revisit_bytes: int = REVISIT_BYTES) -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to files under ``path``.

    The payload is the html in UTF-8; null counts as empty.  Among equal
    payloads of at least ``revisit_bytes`` bytes, the one with the largest
    page_id is stored and the others refer to it.  Repeated rows that share
    this largest page_id are all stored; rows without a page_id refer to a
    row that has one.  The time of capture comes from a ``captured`` column of
    times; without one, all records have the same.  An empty table gives no
    records.
    """
    body = F.coalesce(F.col("html").cast("string"), F.lit(""))
    timed = dict(pages.dtypes).get("captured", "").startswith("timestamp")
    captured = F.col("captured") if timed else F.timestamp_seconds(F.lit(0))
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), body.alias("body"),
                         captured.cast("timestamp").alias("captured"), F.octet_length(body).alias("size"),
                         F.sha1(body.cast("binary")).alias("digest"))
    stores = (pages.where(F.col("size") >= revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("stored"), F.count("*").alias("n")).where("n > 1 and stored is not null"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("stored")), F.col("stored"))
    http = F.concat(_lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                           _header("Content-Length", F.col("size").cast("string"))), F.lit(BLANK))
    kept = F.when(F.col("refers").isNull(), F.col("body")).otherwise("")
    header = _lines(
        "WARC/1.1",
        _header("WARC-Type", F.when(F.col("refers").isNull(), "response").otherwise("revisit")),
        _header("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                           F.lit(">"))),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp("captured", F.current_timezone()),
                                           "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20]+", "%20")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _header("WARC-Refers-To", F.concat(F.lit("<urn:page:"), F.col("refers").cast("string"), F.lit(">"))),
        F.when(F.col("refers").isNotNull(), F.lit(
            "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        "Content-Type: application/http; msgtype=response",
        _header("Content-Length", (F.octet_length("http") + F.octet_length("kept")).cast("string")))
    (pages.join(stores, "digest", "left").withColumn("refers", refers)
     .withColumns({"http": http, "kept": kept})
     .select(F.concat(header, F.lit(BLANK), F.col("http"), F.col("kept")).alias("value"))
     .write.option("lineSep", BLANK).option("compression", "gzip").text(path))


def records(parts: Iterator[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header and block of every record in a byte stream that was cut at its blank lines."""
    blank, held, header, need = BLANK.encode(), bytearray(), None, 0
    for part in parts:
        held += part + blank
        while True:
            if header is None:
                while held[:2] == b"\r\n":
                    del held[:2]
                end = held.find(blank)
                if end < 0:
                    break
                lines = held[:end].decode().split("\r\n")[1:]
                header = dict(line.split(": ", 1) for line in lines)
                need = int(header["Content-Length"])
                del held[:end + len(blank)]
            if len(held) < need:
                break
            yield header, bytes(held[:need])
            del held[:need]
            header = None


def url_key(url: str) -> str:
    """The URL with its host reversed, so that the pages of a domain sort together."""
    try:
        parts = urlsplit(url.strip().lower())
        host = ",".join(reversed((parts.hostname or "").removeprefix("www.").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path or '/'}{'?' * bool(parts.query)}{parts.query}"


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def entry(header: dict[str, str], block: bytes) -> tuple:
    """The index entry of a record; a stored payload is measured, a revisit is taken from its headers."""
    http, _, payload = block.partition(BLANK.encode())
    kind, date = header["WARC-Type"], header.get("WARC-Date")
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        size = int(http.rpartition(b"Content-Length: ")[2])
        digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    return (url_key(header.get("WARC-Target-URI", "")), date and datetime.fromisoformat(date).astimezone(UTC),
            _number(header["WARC-Record-ID"]), size, digest, kind, _number(header.get("WARC-Refers-To")))


SCHEMA = pa.schema([("url_key", pa.string()), ("captured", pa.timestamp("us", "UTC")), ("page_id", pa.int64()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                    ("refers_to", pa.int64())])


def _chunks(rows: Iterator[tuple], most: int = 8192) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == most:
            yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r, strict=True)) for r in held], SCHEMA)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist([dict(zip(SCHEMA.names, r, strict=True)) for r in held], SCHEMA)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """An index entry for every record of the archives under ``path``; a record at a time is held in memory."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.column(0).to_pylist())
        yield from _chunks(entry(*record) for record in records(parts))

    return (spark.read.option("lineSep", BLANK).text(path).select(F.col("value").cast("binary"))
            .mapInArrow(parse, ENTRY))


def merge(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs of (key, value) pairs with a loser tree; on equal keys the earlier run comes first.

    Every inner node keeps the run that lost there, so the next smallest
    entry costs one comparison for each level.
    """
    k, heads = len(runs), [next(run, None) for run in runs]
    losers = [-1] * k

    def ahead(a: int, b: int) -> bool:
        if heads[a] is None or heads[b] is None:
            return heads[a] is not None
        return (heads[a][0], a) < (heads[b][0], b)

    def play(run: int) -> int:
        node = (run + k) // 2
        while node:
            if losers[node] < 0:
                losers[node] = run
                return -1
            if ahead(losers[node], run):
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = -1
    for run in range(k):
        winner = max(winner, play(run))
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        winner = play(winner)


def _sort_key(row: tuple) -> tuple:
    """Order by URL key, time and page; null comes first."""
    return row[0], row[1] is not None, row[1], row[2] is not None, row[2]


def merge_index(entries: DataFrame) -> DataFrame:
    """Index entries in global order of URL key, time and page id.

    The entries are dealt out by ranges of that whole order, so that even a
    URL with very many captures spreads over tasks.  Within a task, every
    batch is sorted into a run and the runs are merged.
    """
    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run(batch: pa.RecordBatch) -> Iterator[tuple]:
            batch = batch.take(pa.compute.sort_indices(
                batch, [(name, "ascending") for name in ORDER], null_placement="at_start"))
            for start in range(0, len(batch), 1024):
                for row in zip(*batch.slice(start, 1024).to_pydict().values(), strict=True):
                    yield _sort_key(row), row

        yield from _chunks(row for _, row in merge([run(batch) for batch in batches]))

    return entries.repartitionByRange(*ORDER).mapInArrow(merged, ENTRY)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages of a folder to web archives, read them back and return the merged capture index."""
    path = work_dir(spark, "archive")
    write_archive(read(spark, folder, "pages"), path)
    index = merge_index(stored(read_archive(spark, path), "captures"))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
