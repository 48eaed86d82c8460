"""Declared schemas of the raw warehouse tables and the landed files.

Reading with a declared schema skips inference, fixes column types for every
downstream operator and lets a missing optional column come back as nulls.
"""

from __future__ import annotations

from pyspark.sql import types as T

ENTITIES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("base_experience", T.IntegerType()),
    T.StructField("order_id", T.IntegerType()),
    T.StructField("is_default", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ENTITY_TYPES = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("type_id", T.IntegerType()),
    T.StructField("type_name", T.StringType()),
    T.StructField("slot", T.IntegerType()),
])

ENTITY_STATS = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("stat_name", T.StringType()),
    T.StructField("base_stat", T.IntegerType()),
    T.StructField("effort", T.IntegerType()),
])

ENTITY_ABILITIES = T.StructType([
    T.StructField("entity_id", T.LongType()),
    T.StructField("ability_id", T.IntegerType()),
    T.StructField("ability_name", T.StringType()),
    T.StructField("is_hidden", T.BooleanType()),
    T.StructField("slot", T.IntegerType()),
])

USAGE_STATS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("entity_name", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("usage_percentage", T.DecimalType(8, 4)),
    T.StructField("rank_position", T.IntegerType()),
    T.StructField("month_year", T.StringType()),
    T.StructField("raw_count", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

USAGE_REPORTS = T.StructType([
    T.StructField("report_path", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("content", T.StringType()),
])

ENTITY_DOCS = T.StructType([
    T.StructField("doc_url", T.StringType()),
    T.StructField("entity_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

INDEX_PAGES = T.StructType([
    T.StructField("page_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("html", T.StringType()),
])

# The body of an entity document.  Only the fields the loaders use are
# declared, so the long ``moves`` array is skipped by the JSON parser.
ENTITY_DOC_BODY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("weight", T.IntegerType()),
    T.StructField("base_experience", T.IntegerType()),
    T.StructField("order", T.IntegerType()),
    T.StructField("is_default", T.BooleanType()),
    T.StructField("types", T.ArrayType(T.StructType([
        T.StructField("slot", T.IntegerType()),
        T.StructField("type", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("url", T.StringType()),
        ])),
    ]))),
    T.StructField("stats", T.ArrayType(T.StructType([
        T.StructField("base_stat", T.IntegerType()),
        T.StructField("effort", T.IntegerType()),
        T.StructField("stat", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("url", T.StringType()),
        ])),
    ]))),
    T.StructField("abilities", T.ArrayType(T.StructType([
        T.StructField("ability", T.StructType([
            T.StructField("name", T.StringType()),
            T.StructField("url", T.StringType()),
        ])),
        T.StructField("is_hidden", T.BooleanType()),
        T.StructField("slot", T.IntegerType()),
    ]))),
])

# The children of a document with their keys, to tell a missing key from a null.
ENTITY_DOC_CHILDREN = "types array<map<string,string>>, stats array<map<string,string>>, abilities array<map<string,string>>"

# Keys a document must carry to land; base_experience may be absent.
REQUIRED_DOC_KEYS = ("id", "name", "height", "weight", "order", "is_default",
                     "types", "stats", "abilities")

RAW_TABLES = {
    "entities": ENTITIES,
    "entity_types": ENTITY_TYPES,
    "entity_stats": ENTITY_STATS,
    "entity_abilities": ENTITY_ABILITIES,
    "usage_stats": USAGE_STATS,
}

LANDED_TABLES = {
    "usage_reports": USAGE_REPORTS,
    "entity_docs": ENTITY_DOCS,
    "index_pages": INDEX_PAGES,
}

ALL_TABLES = {**RAW_TABLES, **LANDED_TABLES}

# What a raw column holds when an exported row lacks the field; LOAD_TIME stands for the time of the load.
LOAD_TIME = "load time"
RAW_DEFAULTS = {
    "entities": {"is_default": True, "created_at": LOAD_TIME},
    "entity_abilities": {"is_hidden": False},
    "usage_stats": {"created_at": LOAD_TIME},
}
