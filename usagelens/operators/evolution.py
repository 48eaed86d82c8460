"""How the top of each format changes from month to month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TOP = 20


def meta_evolution(usage: DataFrame, top: int = TOP) -> DataFrame:
    """Names that enter and drop out, usage that shifts and the leader, per format and month.

    ``usage`` are cleaned usage rows.  Every name counts in its own month and,
    as what was there before, in the format's next month with rows; one
    aggregate then compares the two, so no month is joined to another.
    """
    parts = F.regexp_extract("month_year", r"^(\d{4})-(\d{1,2})$", 1), F.regexp_extract("month_year", r"^(\d{4})-(\d{1,2})$", 2)
    now = (usage.where(F.col("rank_position") <= top).where(F.col("month_year").rlike(r"^\d{4}-\d{1,2}$"))
           .groupBy("format", F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0")).alias("month"),
                    F.col("entity_name_clean").alias("name"))
           .agg(F.avg("usage_percentage").cast("double").alias("usage")))
    by_month = Window.partitionBy("format").orderBy("month")
    months = now.select("format", "month").distinct().select(
        "format", "month", F.lead("month").over(by_month).alias("next"), F.lag("month").over(by_month).isNull().alias("first"))
    later = (now.join(months.where("next is not null"), ["format", "month"])
             .select("format", F.col("next").alias("month"), "name", F.lit(None).cast("double").alias("usage"),
                     F.col("usage").alias("before")))
    compared = (now.withColumn("before", F.lit(None).cast("double")).unionByName(later).groupBy("format", "month", "name")
                .agg(F.max("usage").alias("usage"), F.max("before").alias("before")))
    there, was = F.col("usage").isNotNull(), F.col("before").isNotNull()
    shift = F.abs(F.coalesce("usage", F.lit(0.0)) - F.coalesce("before", F.lit(0.0)))
    result = (compared.groupBy("format", "month")
              .agg(F.count_if(there).alias("names"), F.count_if(there & ~was).alias("entered"),
                   F.count_if(was & ~there).alias("dropped"), F.sum(shift).alias("usage_shift"),
                   F.min_by("name", F.when(there, F.struct(-F.col("usage"), F.col("name")))).alias("leader"))
              .join(months.select("format", "month", "first"), ["format", "month"]))

    def later_only(value):
        return F.when(~F.col("first"), value)

    return result.select(
        "format", F.col("month").alias("month_year"), "names", later_only(F.col("entered")).alias("entered"),
        later_only(F.col("dropped")).alias("dropped"), later_only(F.col("usage_shift")).alias("usage_shift"), "leader",
        later_only(F.col("leader") != F.lag("leader").over(by_month)).alias("leader_changed"))
