"""Landed usage reports: parse whole report files into typed rows.

A report is one row holding the whole file text.  Many reports fit into one
small compressed file, which a single task would parse, so they are dealt out
over the cluster first.  The grammar is applied with column expressions on the
split lines of a report, without Python: the header position and the
battle-total lines are found by scanning the line array once, then each
exploded line is split and typed.

Grammar: split on newlines and strip each line.  A line containing
``Total battles:`` sets the running total to its first digit run (0 before
any).  Rows count only after a line starting with the header marker; header
lines are skipped.  A row starts with '|' and splits on '|' into at least six
pieces; pieces 1 to 5 are rank, name, usage %, raw count and raw %.  A piece
that does not convert drops that row only.  Month and format come from the
file path ``{month}/{format}-{cutoff}.txt``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagelens.functions import strip_text, try_cast

HEADER_MARKER = "| Rank | Entity"
TOTAL_MARKER = "Total battles:"
# Only files of this cutoff are requested by the loader.
REQUESTED_SUFFIX = "-1695.txt"

ROW_FIELDS = ("line_no", "rank", "entity_name", "usage_text", "usage_percentage", "raw_count",
              "raw_percentage", "total_battles")
VERSION_KEY = ("report_path", "fetched_at", "content_hash")


def _number_text(piece: Column) -> Column:
    # Drop the trailing percent signs of a stripped piece.
    return F.rtrim(piece, F.lit("%"))


def _decimal(text: Column) -> Column:
    """A plain decimal number; words such as nan and type suffixes such as 1d give null."""
    return F.when(text.rlike(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"), try_cast(text, "double"))


def path_month(path: Column) -> Column:
    """First segment of a report path."""
    return F.element_at(F.split(path, "/"), 1)


def path_format(path: Column) -> Column:
    """File name of a report path without '.txt' and without its last '-' piece."""
    name = F.regexp_replace(F.element_at(F.split(path, "/"), -1), r"\.txt$", "")
    return F.regexp_replace(name, "-[^-]*$", "")


def _first_header(lines: Column, header_marker: str) -> Column:
    """0-based position of the first line starting with the header marker, null if none."""
    return F.array_min(F.filter(
        F.transform(lines, lambda line, i: F.when(line.startswith(header_marker), i)),
        lambda i: i.isNotNull()))


def _total_lines(lines: Column) -> Column:
    """(position, value) of each line holding a battle total with a digit run."""
    return F.filter(
        F.transform(lines, lambda line, i: F.when(
            line.contains(TOTAL_MARKER),
            F.named_struct(F.lit("i"), i, F.lit("v"),
                           try_cast(F.regexp_extract(line, r"(\d+)", 1), "bigint")))),
        lambda t: t.isNotNull() & t["v"].isNotNull())


def _report_lines(reports: DataFrame, header_marker: str) -> DataFrame:
    """One row per line of each report, carrying the file's header position and battle totals.

    The header position and the (usually single) battle-total lines are
    computed in a projection of their own below ``posexplode_outer``, so they
    are evaluated once per file rather than once per emitted line, and the file
    text is not carried past the explode.  The outer form keeps Spark from
    splitting the text again just to drop reports without lines; a null text
    gives one null line.
    """
    tasks = int(reports.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    per_file = reports.select("report_path", "fetched_at", "content").repartition(tasks).select(
        "report_path", "fetched_at",
        F.sha2(F.col("content"), 256).alias("content_hash"),
        F.transform(F.split(F.col("content"), "\n"), strip_text).alias("lines"))
    per_file = per_file.select(
        "report_path", "fetched_at", "content_hash", "lines",
        _first_header(F.col("lines"), header_marker).alias("header"),
        _total_lines(F.col("lines")).alias("totals"))
    return per_file.select("report_path", "fetched_at", "content_hash", "header", "totals",
                           F.posexplode_outer("lines").alias("i", "line"))


def explode_rows(reports: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """Typed rows of every report row (repeated input rows repeat), with version key columns.

    The stripped pieces of a line pass through a one-element ``explode``; else
    Spark would copy the split into every expression and filter that reads one.
    """
    after_header = F.coalesce(F.col("i") > F.col("header"), F.lit(False))
    lines = _report_lines(reports, header_marker).where(
        after_header & F.col("line").startswith("|") & ~F.col("line").startswith("| Rank"))
    pieces = F.transform(F.split(F.col("line"), r"\|"), strip_text)
    lines = lines.select("report_path", "fetched_at", "content_hash", "totals", "i",
                         F.explode(F.array(pieces)).alias("pieces"))

    def piece(n: int) -> Column:
        return F.try_element_at(F.col("pieces"), F.lit(n + 1))

    total = F.try_element_at(F.filter("totals", lambda t: t["i"] <= F.col("i")), F.lit(-1))["v"]
    usage_text = _number_text(piece(3))
    typed = lines.where(F.size("pieces") >= 6).select(
        "report_path", "fetched_at", "content_hash",
        (F.col("i") + 1).cast("int").alias("line_no"),
        try_cast(piece(1), "int").alias("rank"),
        F.lower(piece(2)).alias("entity_name"),
        usage_text.alias("usage_text"),
        _decimal(usage_text).alias("usage_percentage"),
        try_cast(piece(4), "bigint").alias("raw_count"),
        _decimal(_number_text(piece(5))).alias("raw_percentage"),
        F.coalesce(total, F.lit(0).cast("bigint")).alias("total_battles"),
        path_format(F.col("report_path")).alias("format"),
        path_month(F.col("report_path")).alias("month_year"),
    )
    return typed.where(F.col("rank").isNotNull() & F.col("usage_percentage").isNotNull()
                       & F.col("raw_count").isNotNull() & F.col("raw_percentage").isNotNull())


def parse_usage_reports(reports: DataFrame, header_marker: str = HEADER_MARKER) -> DataFrame:
    """One typed row per parsed report line; a file landed twice gives its rows twice."""
    return explode_rows(reports, header_marker).select(
        "report_path", "fetched_at", "line_no", "rank", "entity_name", "usage_percentage",
        "raw_count", "raw_percentage", "format", "month_year", "total_battles")
