"""Benchmark decontamination: latent semantic search for test items inside a corpus.

Benchmark items are cut into passages of half a window, so that every passage of a copy lies whole
in some window of the document, however long the item is. Passages become TF-IDF vectors, weighted
by how many documents of the corpus use a word. Each group of passages gets its own latent space by
a randomised singular value decomposition, with as many directions as passages, so a larger
benchmark takes more groups and loses nothing. Windows that hold enough of a passage's weight are
candidates. A candidate is a leak if enough of the item's words follow in the same order, and,
where words were changed, if the answer is there as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.columns import present
from ledgerloom.llm.word_hashes import word_hashes
from ledgerloom.sources.tables import read_table


@dataclass(frozen=True)
class LeakLimits:
    """Sizes of the latent index and limits of the tests.

    ``rank`` is the number of directions of a latent space and of the passages that share it.
    ``terms``, ``rank`` and ``groups_per_pass`` bound what is broadcast, whatever the corpus holds;
    a larger benchmark takes several passes. ``min_weight`` is the share of a passage's weight that
    a window must hold.
    """

    terms: int = 1 << 17
    rank: int = 240
    spare: int = 16
    rounds: int = 1
    window: int = 24
    min_weight: float = 0.3
    min_common: float = 0.6
    surely_common: float = 0.8
    answer_share: float = 0.25
    min_answer: float = 0.5
    min_item_words: int = 5
    items_per_pass: int = 20_000
    groups_per_pass: int = 64


LIMITS = LeakLimits()


#: Letters, digits and everything beyond ASCII belong to words.
IN_WORD = np.array([chr(b).isalnum() or b >= 0x80 for b in range(256)])


def word_terms(texts: list[str], size: int) -> list[np.ndarray]:
    """The words of each text, lower-cased and hashed to terms 0 to ``size`` - 1, a power of two."""
    spare_bits = np.uint64(64 - size.bit_length() + 1)
    return [(h >> spare_bits).astype(np.int64) for h in word_hashes((t.lower() for t in texts), IN_WORD)]


def document_counts(docs: DataFrame, limits: LeakLimits = LIMITS) -> tuple[np.ndarray, int]:
    """In how many documents each term occurs, over the whole corpus, and the number of documents."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen = np.zeros(limits.terms + 1, np.int64)
        for batch in batches:
            for words in word_terms(batch["text"].tolist(), limits.terms):
                seen[np.unique(words)] += 1
            seen[-1] += len(batch)
        used = np.flatnonzero(seen)
        yield pd.DataFrame({"term": used, "n": seen[used]})

    rows = docs.select(present(F.col("text")).alias("text")).mapInPandas(count, "term int, n bigint").groupBy("term").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(limits.terms + 1, np.int64)
    counts[rows["term"].to_numpy(int)] = rows["n"]
    return counts[:-1], int(counts[-1])


def passages_of(words: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """Place and words of the passages of about equal length, at most ``size`` words, that make up an item."""
    parts = np.array_split(words, -(-len(words) // size))
    return list(zip(np.cumsum([0, *map(len, parts)]).tolist(), parts))


def latent_weights(passages: list[np.ndarray], idf: np.ndarray, limits: LeakLimits = LIMITS) -> tuple[np.ndarray, np.ndarray]:
    """The passages' terms, and the share of each passage's weight that one occurrence of a term brings.

    Terms and passages are compared in the latent space of the passages. As the projection is linear,
    the shares of a window's words add up to the share that the window holds.
    """
    terms, place = np.unique(np.concatenate(passages), return_inverse=True)
    rows = np.zeros((len(passages), len(terms)))
    np.add.at(rows, (np.repeat(np.arange(len(passages)), [len(p) for p in passages]), place), idf[terms][place])
    lengths = np.linalg.norm(rows, axis=1, keepdims=True)
    rows /= lengths
    space = np.random.default_rng(len(terms)).standard_normal((len(terms), limits.rank + limits.spare))
    for _ in range(limits.rounds + 1):
        space = np.linalg.qr(rows.T @ (rows @ space))[0]
    turn = np.linalg.svd(rows @ space, full_matrices=False)[2]
    space = space @ turn[: limits.rank].T
    return terms, ((space * idf[terms, None]) @ (rows @ space / lengths).T).astype(np.float32)


def word_places(words: np.ndarray) -> dict[int, int]:
    """For each term, a number whose bits say where it stands."""
    places: dict[int, int] = {}
    for i, term in enumerate(words.tolist()):
        places[term] = places.get(term, 0) | 1 << i
    return places


def common_words(places: dict[int, int], size: int, text: list[int]) -> int:
    """Length of the longest common subsequence of ``size`` words and a text, one machine operation per shared word."""
    full = row = (1 << size) - 1
    for term in text:
        met = row & places.get(term, 0)
        row = (row + met | row - met) & full
    return size - row.bit_count()


class LeakIndex:
    """Groups of passages in their latent spaces, and the items that they come from.

    ``groups`` holds (item, place in the item, words) of every passage of a group, ``weights`` the
    group's latent weights.
    """

    def __init__(self, limits: LeakLimits, idf: np.ndarray, items: dict[int, tuple[object, np.ndarray]], groups: list, weights: list):
        self.limits, self.idf, self.items = limits, idf.astype(np.float32), items
        self.passages = [[(item, place, len(words)) for item, place, words in group] for group in groups]
        known = np.unique(np.concatenate([terms for terms, _ in weights]))
        self.row = np.zeros(limits.terms, np.int32)
        self.row[known] = np.arange(1, len(known) + 1)
        self.tables = [np.concatenate((np.zeros((1, table.shape[1]), np.float32), table)) for _, table in weights]
        self.places = np.zeros((len(weights), len(known) + 1), np.int32)
        self.most = np.zeros((len(known) + 1, len(weights)), np.float32)
        for g, (terms, table) in enumerate(weights):
            self.places[g, self.row[terms]] = np.arange(1, len(terms) + 1)
            self.most[self.row[terms], g] = np.maximum(table.max(axis=1), 0)
        self.known = {item: word_places(words) for item, (_, words) in items.items()}

    def candidates(self, doc: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(first word of the window, group, passage) of every window close to a passage.

        Windows overlap by half, so halves are summed once. The most that each word can bring to any
        passage of a group rules out windows before they are compared.
        """
        half, least = self.limits.window // 2, self.limits.min_weight
        rows = np.zeros((max(-(-len(doc) // half), 2), half), np.int32)
        rows.reshape(-1)[: len(doc)] = self.row[doc]
        for first in range(0, len(rows) - 1, 250):
            some = rows[first : first + 251]
            most = self.most[some].sum(axis=1)
            near = most[:-1] + most[1:] >= least
            for g in np.flatnonzero(near.any(axis=0)).tolist():
                windows = np.flatnonzero(near[:, g])
                used = np.union1d(windows, windows + 1)
                sums = self.tables[g][self.places[g][some[used]]].sum(axis=1)
                at = np.searchsorted(used, windows)
                held = sums[at] + sums[at + 1]
                for w, passage in np.argwhere(held >= least).tolist():
                    yield (first + int(windows[w])) * half, g, passage

    def cosine(self, a: np.ndarray, b: np.ndarray) -> float:
        """Cosine of the TF-IDF vectors of two word lists."""
        terms, place = np.unique(np.concatenate((a, b)), return_inverse=True)
        x, y = (np.bincount(p, minlength=len(terms)) * self.idf[terms] for p in (place[: len(a)], place[len(a) :]))
        return float(x @ y / max(np.linalg.norm(x) * np.linalg.norm(y), 1e-9))

    def leaks(self, doc: np.ndarray) -> dict[int, tuple[float, float]]:
        """Item -> (cosine, share of its words found in order) for every item that a document holds.

        The words before and after a passage are looked for in twice as many words of the document.
        """
        found: dict[int, tuple[float, float]] = {}
        for start, g, passage in self.candidates(doc) if len(doc) else ():
            item, place, size = self.passages[g][passage]
            if item in found and found[item][1] == 1:
                continue
            words, known = self.items[item][1], self.known[item]
            around = doc[max(0, start - 2 * place) : start + self.limits.window + 2 * (len(words) - place - size)].tolist()
            shared = [term for term in around if term in known]
            if len(shared) < self.limits.min_common * len(words):
                continue
            share = common_words(known, len(words), shared) / len(words)
            answer = words[-max(int(len(words) * self.limits.answer_share), 3) :]
            if share >= self.limits.surely_common or share >= self.limits.min_common and common_words(word_places(answer), len(answer), shared) >= self.limits.min_answer * len(answer):
                close = self.cosine(words[place : place + size], doc[start : start + self.limits.window])
                found[item] = max(found.get(item, (0.0, 0.0)), (close, share), key=lambda x: x[1])
        return found


def leak_indexes(spark: SparkSession, ids: list, texts: list[str], idf: np.ndarray, limits: LeakLimits = LIMITS) -> Iterator[LeakIndex]:
    """Indexes that together hold all passages of the items; one Spark task works out each latent space."""
    items = {i: (item_id, words) for i, (item_id, words) in enumerate(zip(ids, word_terms(texts, limits.terms))) if len(words) >= limits.min_item_words}
    passages = [(i, place, part) for i, (_, words) in items.items() for place, part in passages_of(words, limits.window // 2)]
    groups = [passages[k : k + limits.rank] for k in range(0, len(passages), limits.rank)]
    for k in range(0, len(groups), limits.groups_per_pass):
        some = groups[k : k + limits.groups_per_pass]
        words = [[part for _, _, part in group] for group in some]
        weights = spark.sparkContext.parallelize(words, len(words)).map(lambda group: latent_weights(group, idf, limits)).collect()
        yield LeakIndex(limits, idf, {i: items[i] for group in some for i, _, _ in group}, some, weights)


def find_leaks(docs: DataFrame, benchmark: DataFrame, limits: LeakLimits = LIMITS) -> DataFrame:
    """doc_id, item_id, ``cosine`` and ``common`` (share of the item's words) for every leaked item.

    ``benchmark`` has item_id and text. Null and empty texts leak nothing, items with fewer than
    ``min_item_words`` words are not searched for, repeated rows are reported once per document and
    item, and other columns are not read.
    """
    spark = docs.sparkSession
    kinds = [docs.schema["doc_id"].dataType.simpleString(), benchmark.schema["item_id"].dataType.simpleString()]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, cosine double, common double"
    items = benchmark.select("item_id", present(F.col("text")).alias("text")).distinct()
    counts, n_docs = document_counts(docs, limits)
    idf = np.log((n_docs + 1) / (counts + 1)) + 0.1
    passes = -(-items.count() // limits.items_per_pass)
    found = spark.createDataFrame([], schema)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        for index in leak_indexes(spark, part["item_id"].tolist(), part["text"].tolist(), idf, limits):
            sent = spark.sparkContext.broadcast(index)

            def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
                index = sent.value
                for batch in batches:
                    texts = word_terms(batch["text"].tolist(), limits.terms)
                    rows = [(doc, index.items[i][0], *how) for doc, words in zip(batch["doc_id"], texts) for i, how in index.leaks(words).items()]
                    yield pd.DataFrame(rows, columns=["doc_id", "item_id", "cosine", "common"])

            found = found.unionByName(docs.select("doc_id", present(F.col("text")).alias("text")).mapInPandas(search, schema))
    return found.groupBy("doc_id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("common").alias("common"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    return docs.join(find_leaks(docs, benchmark).select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def corpus_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the whole corpus."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
