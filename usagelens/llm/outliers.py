"""Quality rules: counts that betray junk, and robust outliers among similar documents.

Fixed rules reject documents that are too short or repeat themselves.  The
others are compared with the documents of their own language and source: a
minimum-covariance-determinant estimate gives the centre and spread of the
larger, coherent part of a group, untouched by the junk in it, and a document
too far away by Mahalanobis distance is rejected.  Everything is column
expressions, aggregates and joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagelens.llm.common import read, stored

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class OutlierRule:
    """How outliers are found; distances are squared Mahalanobis distances."""

    #: Share of a group that the estimate rests on.
    core: float = 0.75
    #: Concentration steps from each start.
    steps: int = 3
    #: The spread of a statistic counts as this much at least, so that a constant one can be compared.
    least_spread: float = 0.05
    #: Of four standard normal statistics, one document in a hundred million lies beyond this distance.
    cutoff: float = 45.0
    #: A source with fewer documents is judged with the rest of its language.
    least_documents: int = 100


def count_features(docs: DataFrame) -> DataFrame:
    """Add to each row of ``docs`` the counts of its whole ``text``; a null text has none of anything.

    Words are runs of characters other than ASCII white space.  The counts:
    words, characters in words, markup symbols, lines with a word that equal
    an earlier line, and words inside five-word windows found twice or more.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    hashes = F.transform(F.sequence(F.lit(0), F.size("_words") - WINDOW),
                         lambda i: F.xxhash64(*[F.get("_words", i + k) for k in range(WINDOW)]))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(F.translate(line, "\t\x0b\x0c\r", "    ")) != "")
    pairs = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    alike = F.filter("_pairs", lambda p, k: (F.get("_pairs", k - 1)["h"] == p.h) | (F.get("_pairs", k + 1)["h"] == p.h))
    fresh = F.transform("_starts", lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - p, F.lit(WINDOW))))
    return (docs.withColumns({"_words": F.array_remove(F.split(text, SPACES), ""), "_lines": lines,
                              "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long")})
            .withColumns({
                "n_words": F.size("_words").cast("long"),
                "word_chars": F.length(F.array_join("_words", "")).cast("long"),
                "n_lines": F.size("_lines").cast("long"),
                "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
                "_windows": F.when(F.size("_words") >= WINDOW, hashes)})
            .withColumn("_pairs", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), pairs))
            .withColumn("_starts", F.sort_array(F.transform(alike, lambda p: p.i)))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(fresh, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
            .drop("_words", "_lines", "_windows", "_pairs", "_starts"))


def base_failed() -> Column:
    """Fewer than ten words, or over a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def statistics() -> list[Column]:
    """The vector that is compared.  Added constants keep the ratios of short texts calm."""
    words = F.col("n_words") + 50
    return [F.log((F.col("word_chars") + 250) / words), F.asinh(10 * F.col("n_symbols") / words),
            F.col("n_dup_lines") / (F.col("n_lines") + 10), F.col("n_repeat_words") / words]


SIZE = 4
X = [f"x{i}" for i in range(SIZE)]
CENTRE = [f"m{i}" for i in range(SIZE)]
FACTOR = [f"l{i}{j}" for i in range(SIZE) for j in range(i + 1)]


def _distance() -> Column:
    """Squared distance of the statistics from the centre, by forward substitution in the Cholesky factor."""
    solved: list[Column] = []
    for i in range(SIZE):
        rest = F.col(X[i]) - F.col(CENTRE[i])
        for j in range(i):
            rest = rest - F.col(f"l{i}{j}") * solved[j]
        solved.append(rest / F.col(f"l{i}{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _estimate(rows: DataFrame, keys: list[str], rule: OutlierRule) -> DataFrame:
    """Centre, Cholesky factor of the covariance and its log determinant, for each group."""
    means = [F.avg(x).alias(m) for x, m in zip(X, CENTRE, strict=True)]
    spread = [F.covar_pop(X[i], X[j]).alias(f"c{i}{j}") for i in range(SIZE) for j in range(i + 1)]
    found = rows.groupBy(*keys).agg(*means, *spread)
    for i in range(SIZE):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}") + (rule.least_spread ** 2 if i == j else 0)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            found = found.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    volume = sum((F.log(f"l{i}{i}") for i in range(1, SIZE)), F.log("l00"))
    return found.select(*keys, *CENTRE, *FACTOR, volume.alias("volume"))


def group_estimates(rows: DataFrame, rule: OutlierRule) -> DataFrame:
    """The minimum-covariance-determinant estimate of every group (lang, source) of statistic vectors.

    Two starts, all documents and those near the medians, are concentrated in
    turn: the nearest part of a group gives the next estimate.  The one of
    smaller determinant wins.
    """
    keys = ["start", "lang", "source"]
    middle = rows.groupBy("lang", "source").agg(*[F.percentile_approx(x, 0.5, 1000).alias(m)
                                                  for x, m in zip(X, CENTRE, strict=True)])
    near = sum((F.abs(F.col(x) - F.col(m)) for x, m in zip(X[1:], CENTRE[1:], strict=True)),
               F.abs(F.col(X[0]) - F.col(CENTRE[0])))
    ranked = rows.join(middle, ["lang", "source"]).withColumn("away", near)
    half = ranked.groupBy("lang", "source").agg(F.percentile_approx("away", 0.5, 1000).alias("most"))
    core = ranked.join(half, ["lang", "source"]).where("away <= most").select("lang", "source", *X)
    both = _estimate(rows.withColumn("start", F.lit(0)).unionByName(core.withColumn("start", F.lit(1))), keys, rule)
    estimate = stored(both, "estimates")
    for _ in range(rule.steps):
        ranked = rows.join(estimate, ["lang", "source"]).withColumn("away", _distance()).select(*keys, *X, "away")
        most = ranked.groupBy(*keys).agg(F.percentile_approx("away", rule.core, 1000).alias("most"))
        estimate = stored(_estimate(ranked.join(most, keys).where("away <= most"), keys, rule), "estimates")
    best = estimate.groupBy("lang", "source").agg(
        F.min_by(F.struct(*CENTRE, *FACTOR), F.struct("volume", "start")).alias("best"))
    return best.select("lang", "source", "best.*")


def judge_documents(docs: DataFrame, rule: OutlierRule = OutlierRule()) -> DataFrame:
    """Judge every row of ``docs`` (doc_id, text, lang, source).

    Returns doc_id, the counts, ``base_failed``, ``kept`` and ``distance``
    (null where a fixed rule failed).  A null or empty text fails the fixed
    rules.  Null languages and sources form groups of their own; a source
    with few documents shares one group with the other small sources of its
    language.  Repeated rows are judged alike and all returned; other columns
    are ignored; an empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
                       F.coalesce(F.col("source").cast("string"), F.lit("")).alias("origin"))
    counted = count_features(docs).withColumn("base_failed", base_failed())
    rows = stored(counted.select("doc_id", "lang", "origin", *COUNTS, "base_failed",
                                 *[x.alias(name) for x, name in zip(statistics(), X, strict=True)]), "statistics")
    passed = rows.where("not base_failed")
    large = (passed.groupBy("lang", "origin").count().where(F.col("count") >= rule.least_documents)
             .select("lang", "origin", F.concat(F.lit("="), "origin").alias("named")))
    grouped = rows.join(large, ["lang", "origin"], "left").withColumn("source", F.coalesce("named", F.lit("")))
    estimates = group_estimates(grouped.where("not base_failed").select("lang", "source", *X), rule)
    judged = grouped.join(estimates, ["lang", "source"], "left")
    distance = F.when(~F.col("base_failed"), _distance())
    return (judged.withColumn("distance", distance)
            .select("doc_id", *COUNTS, "base_failed",
                    (~F.col("base_failed") & (F.col("distance") <= rule.cutoff)).alias("kept"), "distance"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict for every document of a folder."""
    return judge_documents(read(spark, folder, "documents"))
