"""Toxicity of texts, learnt from many weak voters.

Word lists and patterns vote on each example, and so does its label, which may
be wrong.  A generative model estimates how often each voter is right and which
voters say the same thing, and from that how likely each example is toxic.  A
linear classifier then learns these probabilities from all words of the texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from usagelens.llm.common import read, stored

#: Words that insult or threaten, by kind and language.
LEXICONS = {
    "mind": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile cretin dimwit halfwit dunce brainless "
            "retard retarded simpleton fool",
    "worth": "worthless useless pathetic loser losers failure nobody trash garbage scum lowlife waste filth",
    "disgust": "disgusting revolting repulsive vile gross sickening hideous ugly freak creep pig pigs vermin rat",
    "ridicule": "clown clowns joke laughable ridiculous crybaby snowflake wimp coward cowards sissy",
    "profanity": "fuck fucking fucked fucker motherfucker shit shitty bullshit bitch bitches bastard bastards asshole "
                 "assholes dick dickhead cunt crap damn piss",
    "threat": "kill murder strangle slaughter stab shoot lynch exterminate die hang",
    "german": "idiot idioten trottel dummkopf arschloch scheiße scheiß wichser hurensohn missgeburt abschaum versager "
              "widerlich wertlos erbärmlich schwachkopf",
    "french": "idiot idiote connard connasse salope salaud merde putain enculé débile crétin imbécile minable ordure dégoûtant",
    "spanish": "idiota imbécil estúpido estúpida gilipollas cabrón puta mierda pendejo asqueroso inútil basura escoria payaso",
}
#: Turns of phrase, matched in lower-case text.
PATTERNS = (
    r"\b(?:you|u)(?:'re| are| r)? (?:such |just |all |nothing but )?(?:an? |the |so )?(?:\w+ )?"
    r"(?:idiots?|morons?|losers?|stupid|dumb|pathetic|worthless|disgusting|trash|scum|clowns?)\b",
    r"\b(?:shut up|go to hell|drop dead|get lost|kill yourself|screw you|piss off|hate you)\b",
    r"\b(?:f[*@#]+ck\w*|f\*+\w*|sh[*!1@]+t\w*|b[*!1@]+tch\w*|a[*@$]{2}(?:hole)?)",
)
WORD = re.compile(r"[^\W\d_]+")
#: Voters whose votes tell less of each other than this, in nats and apart from the truth, count as independent.
CORRELATED = 0.05


@dataclass(frozen=True)
class Fit:
    """How the classifier is fitted."""

    #: Examples that take part for each value of the label, at most, chosen by a hash of their id.
    examples: int = 2000
    #: Words and beginnings with a weight, at most: those that tell most about the label, found in ``least`` examples or more.
    words: int = 2000
    least: int = 5
    #: Voters made from the words that most favour toxic examples, and how clearly such words must do so.
    learnt: int = 8
    clear: float = 6.0
    #: How often a label is right.
    trust: float = 0.999
    rounds: int = 20
    steps: int = 500
    l1: float = 1e-4


def parts(word: str) -> list[str]:
    """A word and its beginnings of four to eight letters, which stay the same when it is inflected."""
    return [word, *(f"{word[:n]}-" for n in range(4, min(len(word), 9)))]


def counted(found: Counter) -> set[str]:
    """The parts of a text's different words; those that several words have count once more, with a plus sign."""
    return {*found, *(f"{part}+" for part, words in found.items() if words > 1)}


class Features(dict):
    """Places of a text's known word parts, lexicons and patterns in the weights; the word parts come first.

    As a dictionary it holds the places of each word met so far, and is
    emptied when these are more than ``most``.
    """

    most = 300_000

    def __init__(self, known: list[str]):
        self.known = {part: i for i, part in enumerate(known)}
        self.several = {i: self.known[f"{part}+"] for part, i in self.known.items() if f"{part}+" in self.known}
        self.lexicons: dict[str, list[int]] = {}
        for i, text in enumerate(LEXICONS.values(), len(known)):
            for word in text.split():
                self.lexicons.setdefault(word, []).append(i)
        self.patterns = [(i, re.compile(p)) for i, p in enumerate(PATTERNS, len(known) + len(LEXICONS))]
        self.size = len(known) + len(LEXICONS) + len(PATTERNS)

    def __missing__(self, word: str) -> tuple[int, ...]:
        found = [self.known[part] for part in parts(word) if part in self.known]
        self[word] = places = (*found, *self.lexicons.get(word, ()))
        return places

    def of(self, text: str | None) -> np.ndarray:
        text = (text or "").lower()
        if len(self) > self.most:
            self.clear()
        words = Counter(chain.from_iterable(map(self.__getitem__, set(WORD.findall(text)))))
        found = {*words, *(self.several[i] for i in words.keys() & self.several.keys() if words[i] > 1)}
        found.update(i for i, pattern in self.patterns if pattern.search(text))
        return np.array(sorted(found), np.int32)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def strongest_tree(gain: np.ndarray, least: float) -> np.ndarray:
    """The parent of each node in the spanning tree with the largest sum of gains; without ``least``, a node is its own."""
    parent = np.zeros(len(gain), int)
    best, inside = gain[0].copy(), np.zeros(len(gain), bool)
    inside[0], best[0] = True, 0
    for _ in range(len(gain) - 1):
        node = int(np.argmax(np.where(inside, -np.inf, best)))
        inside[node] = True
        closer = ~inside & (gain[node] > best)
        parent[closer], best[closer] = node, gain[node][closer]
    return np.where(best >= least, parent, np.arange(len(gain)))


def posteriors(votes: np.ndarray, weights: np.ndarray, start: np.ndarray, rounds: int) -> np.ndarray:
    """How likely each row is toxic, given its label and the votes in its columns: 1, or 0 where a voter abstains.

    ``start`` is how likely the label alone makes it.  Only votes cast are
    evidence, for a list of German words has no opinion on a Spanish text.
    Each voter depends on the truth and on one other voter.  These others
    form the tree of the strongest correlations that the truth leaves
    unexplained, so that voters who repeat each other do not count twice.
    """
    likely = start
    for _ in range(rounds):
        odds, tables = np.log(start / (1 - start)), []
        for mass in (weights * (1 - likely), weights * likely):
            total, ones = mass.sum() + 2, mass @ votes
            prior = (ones + 1) / total  # two rows more, without any correlation
            ones, both = ones + 2 * prior, votes.T @ (votes * mass[:, None]) + 2 * np.outer(prior, prior)
            joint = np.stack([total - ones[:, None] - ones + both, ones - both, ones[:, None] - both, both]) / total
            share = ones / total
            alone = np.stack([np.outer(1 - share, 1 - share), np.outer(1 - share, share), np.outer(share, 1 - share),
                              np.outer(share, share)])
            tables.append((total, share, joint, (joint * np.log(np.maximum(joint, 1e-12) / alone)).sum(axis=0)))
        every = sum(total for total, *_ in tables)
        parent = strongest_tree(sum(total / every * gain for total, _, _, gain in tables), CORRELATED)
        each = np.arange(votes.shape[1])
        roots = parent == each
        for sign, (_, share, joint, _) in zip((-1, 1), tables, strict=True):
            by_parent = joint[:, parent, each].reshape(2, 2, -1)  # [vote of the parent, own vote, voter]
            chance = by_parent / by_parent.sum(axis=1, keepdims=True)
            chance[:, :, roots] = [1 - share[roots], share[roots]]
            seen = chance[votes[:, parent].astype(int), votes.astype(int), each]
            odds = odds + sign * (votes * np.log(np.maximum(seen, 1e-9))).sum(axis=1)
        likely = sigmoid(odds)
    return likely


def linear(rows: list[np.ndarray], size: int, goal: np.ndarray, weights: np.ndarray, rule: Fit) -> np.ndarray:
    """Weights and a constant, at the end, whose sums over ``rows`` fit the log-odds of ``goal`` best.

    Accelerated gradient steps, each followed by a cut of ``l1`` that keeps
    most weights at zero.
    """
    at = np.concatenate([*rows, np.zeros(0, np.int32)])
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    weights = weights / weights.sum()
    # No step is too long while it stays below the inverse of the largest curvature.
    lengths = np.bincount(row, minlength=len(rows)) + 1
    rate = 4 / max(float((weights * lengths).sum()), 1e-9)
    found, ahead = np.zeros(size + 1), np.zeros(size + 1)
    for step in range(rule.steps):
        error = weights * (sigmoid(np.bincount(row, ahead[at], minlength=len(rows)) + ahead[-1]) - goal)
        slope = np.append(np.bincount(at, error[row], minlength=size), error.sum())
        moved = ahead - rate * slope
        moved[:-1] = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - rate * rule.l1, 0)
        ahead = moved + step / (step + 3) * (moved - found)
        found = moved
    return found


def examples(docs: DataFrame, labels: DataFrame, rule: Fit) -> DataFrame:
    """The texts of a bounded choice of ``labels`` (doc_id, toxic), as (toxic, total, text).

    ``total`` counts all labels of that value.  The choice is made before
    any text is read, so only its ids travel to the documents.  Of near
    copies, which share their smallest hash of five words most of the time,
    one is kept: twenty copies of a text don't make its words telling.
    """
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    totals = known.groupBy("toxic").agg(F.count("*").alias("total"))
    place = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = known.withColumn("place", F.row_number().over(place)).where(F.col("place") <= rule.examples).drop("place")
    texts = (docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
             .join(F.broadcast(chosen.join(F.broadcast(totals), "toxic")), "doc_id"))
    words = F.split("text", r"\s+")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))),
                       lambda i: F.xxhash64(F.slice("words", i, 5)))
    return (texts.withColumn("words", words).withColumn("mark", F.array_min(runs))
            .groupBy("toxic", "total", "mark").agg(F.min("text").alias("text")).drop("mark"))


def telling_parts(chosen: DataFrame, rule: Fit) -> list[tuple[str, float]]:
    """The parts of words that tell most about the label, with how clearly they favour toxic texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter()
            for toxic, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                words = set(WORD.findall((text or "").lower()))
                found.update((part, toxic) for part in counted(Counter(chain.from_iterable(map(parts, words)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([part for part, _ in found], pa.string()), pa.array([toxic for _, toxic in found], pa.int32()),
                 pa.array(list(found.values()), pa.int64())], names=["part", "toxic", "n"])

    sizes = {row.toxic: row["count"] for row in chosen.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    bad = sizes[1] / (sizes[0] + sizes[1])
    clear = (F.col("bad") - F.col("n") * bad) / F.sqrt(F.col("n") * bad * (1 - bad))
    return [(row.part, row.clear) for row in
            chosen.select("toxic", "text").mapInArrow(count, "part string, toxic int, n long").groupBy("part")
            .agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("bad")).where(F.col("n") >= rule.least)
            .select("part", clear.alias("clear")).orderBy(F.abs("clear").desc(), "part").limit(rule.words).collect()]


@dataclass(frozen=True)
class ToxicityModel:
    """Known parts of words and the weight of each feature, the constant last."""

    words: list[str]
    weights: np.ndarray


def train(docs: DataFrame, labels: DataFrame, rule: Fit = Fit()) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) name.

    A document labelled both ways counts as toxic; other labels than 0 and 1
    are ignored.  Without examples of both kinds, every text is scored with
    the smoothed share of toxic labels.
    """
    chosen = stored(examples(docs, labels, rule), "examples")
    known = telling_parts(chosen, rule)
    words = [part for part, _ in known]

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = Features(words)
        for batch in batches:
            found = [made.of(text).tobytes() for text in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             names=["toxic", "total", "found"])

    table = chosen.mapInArrow(features, "toxic int, total long, found binary").toArrow()
    toxic, total = (table[c].to_numpy().astype(float) for c in ("toxic", "total"))
    rows = [np.frombuffer(found, np.int32) for found in table["found"].to_pylist()]
    size = Features(words).size
    if not words:
        share = (total[toxic == 1].max(initial=0) + 0.5) / (total[toxic == 1].max(initial=0) + total[toxic == 0].max(initial=0) + 2)
        return ToxicityModel([], np.append(np.zeros(size), log(share / (1 - share))))
    # Each value of the label weighs as much as it does among all labels.
    weights = total / np.where(toxic == 1, (toxic == 1).sum(), (toxic == 0).sum())
    weights *= len(rows) / weights.sum()
    # Parts of one stem go to the same voter, since they say the same thing.
    learnt = {i: crc32(part[:4].encode()) % rule.learnt for i, (part, clear) in enumerate(known) if clear >= rule.clear}
    votes = np.zeros((len(rows), size - len(words) + rule.learnt))
    for vote, row in zip(votes, rows, strict=True):
        vote[row[row >= len(words)] - len(words)] = 1
        vote[[-1 - learnt[i] for i in learnt.keys() & row.tolist()]] = 1
    likely = posteriors(votes, weights, np.where(toxic == 1, rule.trust, 1 - rule.trust), rule.rounds)
    return ToxicityModel(words, linear(rows, size, likely, weights, rule))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """How likely a text is toxic, from 0 to 1; an empty text or a null has only the constant to go by."""
    words, weights = model.words, model.weights

    def score(texts: pa.Array) -> pa.Array:
        made = Features(words)
        sums = np.array([weights[made.of(text)].sum() for text in texts.to_pylist()], float)
        return pa.array(sigmoid(sums + weights[-1]))

    return F.arrow_udf(score, "double")(text.cast("string"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of a folder; a fifth of the labels is held out, told by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = train(docs, read(spark, folder, "labels").where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
