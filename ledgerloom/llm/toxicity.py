"""Toxic passages: maximum-scoring segments over token log-odds.

Log-odds with a Dirichlet prior say how much more often toxic texts use a word, or words with the
same beginning. Over these scores a linear-time scan finds every maximal segment, so a short toxic
passage in a long text counts in full. How high the best segment of a harmless text gets grows
with its length; an extreme-value model of that turns segment scores into probabilities.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import shared_dir
from ledgerloom.llm.columns import present
from ledgerloom.sources.tables import read_table

WORD = re.compile(r"[^\W\d_]+")
#: Word beginnings that are features besides the whole word.
BEGINNINGS = (3, 4, 5, 6, 7, 8)


@dataclass(frozen=True)
class ToxicityLimits:
    """Bounds of the training sample and of the model, and how strict it is."""

    max_rows_per_label: int = 12_000
    max_features: int = 50_000
    prior: float = 20.0
    min_z: float = 3.5
    #: Least log-odds of a feature. In a large sample even common words differ significantly, by
    #: next to nothing; added up over a long text, they would hide a short insult in another.
    min_score: float = 1.0
    drift: float = 0.08
    tail_share: float = 0.1
    significance: float = 0.01


LIMITS = ToxicityLimits()


@dataclass
class ToxicityModel:
    """Feature scores, and the tail of segment scores in harmless texts: rate per word, start and steepness."""

    scores: dict[str, float]
    drift: float
    rate: float = 1e-6
    floor: float = 0.0
    decay: float = 1.0
    significance: float = 0.01

    def chance(self, score: float, words: int) -> float:
        """Probability that a harmless text of so many words has a segment this good."""
        return 1.0 if score <= self.floor else -math.expm1(-words * self.rate * math.exp(-self.decay * (score - self.floor)))

    def toxicity(self, chance: float) -> float:
        """0 to 1, with 0.7 where the chance equals the significance level."""
        return 1 / (1 + 3 / 7 * chance / self.significance)


def features(word: str) -> list[str]:
    return [word, *(word[:k] + "-" for k in BEGINNINGS if len(word) >= k)]


class WordScores(dict):
    """Score of each word: that of its strongest known feature, else 0. Bounded, as words repeat."""

    def __init__(self, model: ToxicityModel):
        self.model = model

    def __missing__(self, word: str) -> float:
        score = max((self.model.scores.get(f, 0.0) for f in features(word)), key=abs)
        if len(self) >= 500_000:
            self.clear()
        self[word] = score
        return score


def maximal_segments(scores: np.ndarray, drift: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, end, score), where unscored words cost ``drift``.

    Each positive word opens a segment; it joins with earlier ones as long as the joined segment
    scores more than its parts. Links to the nearest earlier segment with a lower start keep the
    search linear.
    """
    total = np.concatenate(([0.0], np.cumsum(np.where(scores == 0, -drift, scores))))
    found: list[tuple[int, int, float, float, int]] = []  # first, end, total before, total after, link
    for at in np.flatnonzero(scores > 0).tolist():
        first, end, before, after = at, at + 1, float(total[at]), float(total[at + 1])
        link = len(found) - 1
        while True:
            while link >= 0 and found[link][2] >= before:
                link = found[link][4]
            if link < 0 or found[link][3] >= after:
                break
            first, _, before, _, above = found[link]
            del found[link:]
            link = above
        found.append((first, end, before, after, link))
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _count_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Texts with each feature, by label, added up per task."""
    counts = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"]):
            words = set(WORD.findall(text.lower()))
            counts[toxic].update({f for w in words for f in features(w)})
    names = list(counts[1].keys() | counts[0].keys())
    yield pd.DataFrame({"feature": pd.Series(names, dtype=object), "toxic": [counts[1][f] for f in names], "clean": [counts[0][f] for f in names]})


def training_rows(docs: DataFrame, labels: DataFrame, usable: Column, limits: ToxicityLimits = LIMITS) -> DataFrame:
    """text, toxic, part (0: for the tail, else for counts) and weight of at most ``max_rows_per_label`` rows of each label.

    Rows are chosen by a hash of doc_id, so the choice does not depend on their order. ``weight`` is
    the number of labelled rows that each one stands for.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & usable).select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == k).orderBy(order, "doc_id").limit(limits.max_rows_per_label) for k in (0, 1)]
    count = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    weight = {k: max(count.get(k, 0) / limits.max_rows_per_label, 1.0) for k in (0, 1)}
    return docs.join(chosen[0].unionByName(chosen[1]), "doc_id").select(
        present(F.col("text")).alias("text"), "toxic", F.when(F.col("toxic") == 1, weight[1]).otherwise(weight[0]).alias("weight"),
        F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)).alias("part"))


def fit_toxicity(train: DataFrame, limits: ToxicityLimits = LIMITS) -> ToxicityModel:
    """A model from a bounded set of training rows (see ``training_rows``).

    Without rows of both labels no word has a score, and every text gets a toxicity near 0.
    """
    sizes = {r["toxic"]: r["n"] for r in train.where("part != 0").groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    model = ToxicityModel({}, limits.drift, significance=limits.significance)
    if len(sizes) < 2:
        return model
    share = sizes[1] / (sizes[0] + sizes[1])
    counted = (
        train.where("part != 0").select("text", "toxic").mapInPandas(_count_features, "feature string, toxic bigint, clean bigint")
        .groupBy("feature").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b")).where("a + b >= 5")
    )
    odds = lambda n, of, p: F.log((n + limits.prior * p) / (of + limits.prior - n - limits.prior * p))
    seen = (F.col("a") + F.col("b")) / (sizes[0] + sizes[1])
    scored = counted.withColumn("seen", F.least(seen, F.lit(0.999))).select(
        "feature", (odds(F.col("a"), sizes[1], F.col("seen")) - odds(F.col("b"), sizes[0], F.col("seen"))).alias("score"),
        F.sqrt(1 / (F.col("a") + limits.prior * F.col("seen")) + 1 / (F.col("b") + limits.prior * F.col("seen"))).alias("spread"))
    kept = scored.where(F.abs("score") >= F.greatest(F.lit(limits.min_score), limits.min_z * F.col("spread"))).orderBy(F.desc(F.abs(F.col("score") / F.col("spread"))), "feature").limit(limits.max_features)
    model.scores = {r["feature"]: r["score"] for r in kept.select("feature", "score").collect()}
    # The tail and the strictness come from texts that the scores have not seen.
    weights = {r["toxic"]: r["weight"] for r in train.select("toxic", "weight").distinct().collect()}
    unseen = train.where("part = 0").select(F.col("toxic").alias("doc_id"), "text")
    best = score_texts(unseen, model).select(F.col("doc_id").alias("toxic"), "best", "n_words").toPandas()
    harmless = best[best["toxic"] == 0]
    if harmless["n_words"].sum():
        model.floor = float(harmless["best"].quantile(1 - limits.tail_share))
        above = harmless["best"][harmless["best"] > model.floor] - model.floor
        model.decay = 1 / max(float(above.mean()) if len(above) else 0.0, 0.25)
        model.rate = max(len(above), 1) / float(harmless["n_words"].sum())
        chances = np.array([model.chance(s, n) for s, n in zip(best["best"], best["n_words"])])
        model.significance = best_significance(chances, best["toxic"].to_numpy() == 1, limits.significance, best["toxic"].map(weights).to_numpy(float))
    return model


def best_significance(chances: np.ndarray, toxic: np.ndarray, default: float, weights: np.ndarray) -> float:
    """The chance below which calling a text toxic gives the highest F1, each text counting with its weight."""
    if not toxic.any():
        return default
    order = np.argsort(chances, kind="stable")
    hits = np.cumsum((toxic * weights)[order])
    f1 = 2 * hits / (np.cumsum(weights[order]) + (toxic * weights).sum())
    last_of_tie = np.append(np.diff(chances[order]) > 0, True)
    at = int(np.argmax(np.where(last_of_tie, f1, 0)))
    upper = chances[order][min(at + 1, len(order) - 1)]
    return float(np.clip(math.sqrt(max(chances[order][at], 1e-300) * max(upper, 1e-300)), 1e-300, 0.5))


def score_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, n_words, best segment score, ``toxicity`` (0 to 1) and the significant ``passages`` of every row.

    Passages are (start, end, score) in code points. Null and empty texts have toxicity near 0 and
    no passage; repeated rows are scored alike; other columns are not read.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = sent.value
        of_word = WordScores(known)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = WORD.findall(text.lower())
                segments = maximal_segments(np.fromiter(map(of_word.__getitem__, words), float, len(words)), known.drift)
                best = max((s for _, _, s in segments), default=0.0)
                good = [(a, b, s) for a, b, s in segments if known.chance(s, len(words)) <= known.significance]
                places = [m.span() for m in WORD.finditer(text)] if good else []
                # Lower-casing can change where words end in rare scripts; such texts are reported as one passage.
                exact = len(places) == len(words)
                rows.append((len(words), best, known.toxicity(known.chance(best, len(words))), [
                    {"start": places[a][0] if exact else 0, "end": places[b - 1][1] if exact else len(text), "score": s} for a, b, s in good]))
            yield pd.DataFrame({"doc_id": batch["doc_id"], **dict(zip(("n_words", "best", "toxicity", "passages"), map(list, zip(*rows)) if rows else ([], [], [], [])))})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", present(F.col("text")).alias("text")).mapInPandas(
        score, f"doc_id {kind}, n_words bigint, best double, toxicity double, passages array<struct<start:int,end:int,score:double>>")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by id, whose labels are never learnt."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def toxicity_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score and verdict for every document, learnt from the labels that are not held out."""
    shared_dir(docs.sparkSession)
    model = fit_toxicity(training_rows(docs, labels, ~held_out(F.col("doc_id"))).checkpoint())
    return score_texts(docs, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"), "n_words", "passages")


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of the whole corpus."""
    return toxicity_report(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
