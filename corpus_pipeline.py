"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder), where ``docs`` has the columns of the
``documents`` table, and works on all that the stage before it kept.  Its
result is written and read back before the next one starts, so that a lost
executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm import langid, leaks, packing, secrets, similar
from usagelens.llm.common import read, stored, unused_name

#: Below this probability a text counts as being in no known language.
LEAST_SCORE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or in no language that the labelled ones teach."""
    name = unused_name(docs, "language")
    found = langid.with_language(docs, langid.train(docs), name)
    return found.where((F.col(f"{name}.lang") != langid.UNKNOWN) & (F.col(f"{name}.score") >= LEAST_SCORE)).drop(name)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies; rows that repeat id and text count as copies too."""
    name = unused_name(docs, "row_key")
    keyed = docs.withColumn(name, F.xxhash64("doc_id", "text"))
    groups = similar.similar_groups(keyed.select(F.col(name).alias("doc_id"), "text"))
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name)).distinct()
    return keyed.join(kept, name).dropDuplicates([name]).select(*docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    name = unused_name(docs, "leaks")
    return leaks.with_leaks(docs, read(spark, folder, "benchmark"), name=name).where(F.size(name) == 0).drop(name)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets, and count the characters anew."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the tokens of all documents into training sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_leaked),
    ("secret_scan", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
