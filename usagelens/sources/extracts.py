"""Exported raw tables, one JSON object per line, landed with declared types and defaults.

An exporter leaves fields out; the loaders' declared defaults stand in for
these.  A field that is there and holds null stays null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagelens.functions import try_cast
from usagelens.schemas import LOAD_TIME, RAW_DEFAULTS, RAW_TABLES
from usagelens.sources.sinks import write_table, written


def typed_extract(lines: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """The rows of ``lines`` (value) with the columns and types of a raw table.

    ``accepted`` tells whether a line is one JSON object whose present values
    all fit their types.  Numbers and times are read from their text, so
    decimals and microseconds come back exactly.  Fields that the table does
    not declare are ignored.
    """
    schema, defaults = RAW_TABLES[table], RAW_DEFAULTS.get(table, {})
    fields = ", ".join(f"`{name}` string" for name in schema.names)
    # Through the explode each line is decoded once, and not again for every use of a field.
    decoded = F.struct("value", F.json_object_keys("value").alias("keys"), F.from_json("value", fields).alias("row"))
    found = lines.select(F.explode(F.array(decoded)).alias("line")).select("line.*")
    columns, fits = [], [F.col("keys").isNotNull()]
    for f in schema.fields:
        text = F.col("row")[f.name]
        value = text if f.dataType.typeName() == "string" else try_cast(text, f.dataType.simpleString())
        fits.append(text.isNull() | value.isNotNull())
        if f.name in defaults:
            default = as_of if defaults[f.name] == LOAD_TIME else defaults[f.name]
            value = F.when(F.array_contains("keys", f.name), value).otherwise(F.lit(default).cast(f.dataType))
        columns.append(value.alias(f.name))
    accepted = fits[0]
    for fit in fits[1:]:
        accepted = accepted & fit
    return found.select("value", F.coalesce(accepted, F.lit(False)).alias("accepted"), *columns)


def land_extracts(extracts: dict[str, DataFrame], out_dir: str, as_of: dt.datetime) -> None:
    """Write the raw tables found in ``extracts`` (table name: lines) under ``out_dir``.

    Lines that do not fit are written to ``{table}_rejected`` as they are.
    Landing the same extracts again writes the same tables.
    """
    for table, lines in extracts.items():
        rows = typed_extract(lines, table, as_of)
        landed = written(rows.where("accepted").drop("value", "accepted"), out_dir, table)
        # Lines are decoded a second time only if some did not land.
        rejected = rows.where("not accepted") if landed.count() < lines.count() else lines.where("false")
        write_table(rejected.select("value"), out_dir, f"{table}_rejected")
