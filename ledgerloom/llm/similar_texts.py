"""Near-duplicate texts: an exact Jaccard join on five-word shingles.

Two texts that share 80 % of their shingles must share one among the first few, in any fixed
order. The order here puts rare shingles first. Each rare shingle of a text's prefix is a
signature of its own. Shingles of the frequent class say little alone: where a text consists
mostly of them, its prefix is extended and pairs of neighbouring frequent shingles are the
signatures. Either way no linked pair is missed. Texts that share a signature are candidates, first
with the one that has the fewest shingles of its own, as most others are near it, and then only with
those that stayed outside the largest group of the signature. So large groups of near copies take
little more than linear work. The rare shingles that a text shares with no candidate, and then a few
bits of each set, rule out most candidates; only the others are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.context import run_dir
from ledgerloom.llm.bit_tables import bit_table, counted_table, seems_in, sent_table
from ledgerloom.llm.columns import present
from ledgerloom.llm.components import connected_components
from ledgerloom.llm.word_hashes import MIX, mixed, word_hashes
from ledgerloom.sources.tables import read_table, store

SHINGLE = 5
#: Linked texts have 100 * shared >= PERCENT * all of their shingles.
PERCENT = 80
#: A shingle in more texts than this is frequent. Of more than MAX_FREQUENT such shingles, those in
#: the most texts are.
FREQUENT, MAX_FREQUENT = 12, 1 << 23
#: Each time that the texts of a signature stay in several groups, so many times more of them are compared.
MORE = 16
#: Documents whose signatures a task holds at once.
SIGNED = 1000
#: Documents that are compared with one copy of their leading document in one group.
GROUP = 500
IN_WORD = np.array([b != 0x20 and not 0x09 <= b <= 0x0D for b in range(256)])


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    # In bytes, only A to Z have a lower case.
    for words in word_hashes((t.encode().lower() for t in texts), IN_WORD):
        size = min(SHINGLE, len(words))
        rows = max(len(words) - size + 1, 0) if size else 0
        whole = np.zeros(rows, np.uint64)
        for k in range(size):
            whole = whole * MIX + words[k : k + rows]
        whole = np.sort(mixed(whole))
        yield whole[np.diff(whole, prepend=~whole[:1]) != 0]


def least_shared(size: int) -> int:
    """The fewest shingles that a set of this size shares with any set that it links to."""
    return -(-PERCENT * size // 100)


def whole_signature(shingles: np.ndarray) -> np.ndarray:
    """One hash of an entire set."""
    parts = np.stack((np.ones_like(shingles), shingles, mixed(shingles) * shingles)).sum(axis=1, keepdims=True)
    return mixed(parts[0] + mixed(parts[1]) + mixed(mixed(parts[2])))


def bounded_signatures(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """The signatures of a set under a table of frequent classes; linked sets have one in common.

    With each comes the most shingles that the set shares with another one if this is the first
    signature in common, as no rare shingle before it is shared then. Last comes the number of all
    rare shingles.
    """
    size = len(shingles)
    prefix = size - least_shared(size) + 1
    often = seems_in(frequent, shingles)
    rare = shingles[~often]
    if len(rare) >= prefix:
        return rare[:prefix], size - np.arange(prefix), len(rare)
    # All shared shingles may be frequent. At most a quarter as many others lie between them, so
    # two shared neighbours stand among the first two fifths.
    common = shingles[often]
    common = common[: 2 * len(common) // 5 + 3]
    found = np.concatenate((rare, mixed(common[:-1] * MIX + common[1:])))
    return found, size - np.minimum(np.arange(len(found)), len(rare)), len(rare)


def signatures(shingles: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The signatures alone."""
    return bounded_signatures(shingles, frequent)[0]


def parity_bits(shingles: np.ndarray) -> bytes:
    """One or two bits for each shingle of a set: whether an odd number of shingles falls on the bit.

    Every bit in which two sets differ takes a shingle that only one of them has.
    """
    size = 1 << max(6, len(shingles).bit_length())
    odd = np.bincount((shingles & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """In how many bits two sets differ, the longer row of bits folded to the length of the shorter."""
    short, long = sorted((np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)), key=len)
    return int(np.bitwise_count(short ^ np.bitwise_xor.reduce(long.reshape(-1, len(short)), axis=0)).sum())


def signature_rows(texts: DataFrame) -> DataFrame:
    """sig, doc, n, most, rare and bits: the signatures of each document that another one may share.

    ``most`` and ``rare`` are what ``bounded_signatures`` gives with each.
    ``bits`` are the parity bits of the set. They stand only with the signature of the entire set,
    which only equal sets share. Signatures that no other text has are counted, but not written out.
    """
    def shingles(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        return (s for s in shingle_sets(batch["text"].tolist()) if len(s))

    spark = texts.sparkSession
    frequent = sent_table(spark, counted_table(texts.select("text"), shingles, FREQUENT, MAX_FREQUENT))

    def signed(batch: pd.DataFrame) -> Iterator[np.ndarray]:
        return (signatures(s, frequent.value.bits) for s in shingles(batch))

    repeated = sent_table(spark, counted_table(texts.select("text"), signed, 1))

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (whole[k : k + SIGNED] for whole in batches for k in range(0, len(whole), SIGNED)):
            sigs, most, sizes, bits = [np.zeros(0, np.uint64)], [np.zeros(0, int)], [], []
            for s in shingle_sets(batch["text"].tolist()):
                if not len(s):
                    sizes.append((0, 0, 0))
                    continue
                own, shared, rare = bounded_signatures(s, frequent.value.bits)
                again = seems_in(repeated.value.bits, own)
                own, shared = own[again], shared[again]
                sigs += [whole_signature(s), own]
                most += [np.array([len(s)]), shared]
                sizes.append((len(s), rare, len(own) + 1))
                bits += [parity_bits(s), *[None] * len(own)]
            n, rare, counts = np.array(sizes, int).reshape(-1, 3).T
            yield pd.DataFrame({
                "sig": np.concatenate(sigs).view(np.int64), "doc": np.repeat(batch["doc"].to_numpy(np.int64), counts),
                "n": np.repeat(n, counts), "most": np.concatenate(most), "rare": np.repeat(rare, counts), "bits": pd.Series(bits, dtype=object)})

    return texts.mapInPandas(sign, "sig bigint, doc bigint, n int, most int, rare int, bits binary")


def near_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets differ in few enough parity bits; no linked pair is lost.

    ``sets`` has doc, n and bits.
    """
    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            most = (batch["a_n"] + batch["b_n"]) * (100 - PERCENT)
            good = [(100 + PERCENT) * differing_bits(x, y) <= m for x, y, m in zip(batch["a_bits"], batch["b_bits"], most.tolist())]
            yield batch.loc[np.array(good, bool), ["a", "b", "shared"]]

    for side in ("a", "b"):
        pairs = pairs.join(sets.select(*[F.col(c).alias(new) for c, new in (("doc", side), ("n", side + "_n"), ("bits", side + "_bits"))]), side)
    return pairs.mapInPandas(near, "a bigint, b bigint, shared bigint")


def texts_of(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """The texts of the wanted documents, one row each.

    A bit table first passes the wanted documents and few others, so that most texts are never
    shuffled.
    """
    place = F.xxhash64("doc")
    sent = sent_table(texts.sparkSession, bit_table(wanted.select(place.alias("at")), "at"))

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.loc[seems_in(sent.value.bits, batch["at"].to_numpy(np.int64)), ["doc", "text"]]

    likely = texts.withColumn("at", place).mapInPandas(keep, "doc bigint, text string")
    return likely.join(wanted, "doc", "left_semi").dropDuplicates(["doc"])


def linked_pairs(pairs: DataFrame, corpus: DataFrame, folder: str) -> DataFrame:
    """The pairs (a, b) whose texts reach the similarity.

    All documents that are paired with the same ``a`` go to the same groups of limited size, each with
    a copy of ``a``, so every text travels once for each document that it is compared with.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"))
    others = pairs.join(parts, "a").select(F.col("b").alias("doc"), "a", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"), F.lit(False).alias("leads"))
    leads = parts.select(F.col("a").alias("doc"), "a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("leads"))
    wanted = store(others.unionByName(leads), folder, "compared")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lead = np.zeros(0, np.uint64)
        for batch in batches:
            good = []
            for leads, own in zip(batch["leads"].tolist(), shingle_sets(batch["text"].tolist())):
                if leads:
                    lead = own
                shared = np.count_nonzero(lead[np.minimum(np.searchsorted(lead, own), len(lead) - 1)] == own) if len(lead) else 0
                good.append(not leads and 100 * shared >= PERCENT * (len(lead) + len(own) - shared))
            yield batch.loc[good, ["a", "doc"]].rename(columns={"doc": "b"})

    width = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = texts_of(wanted.select("doc").distinct(), corpus)
    grouped = texts.join(wanted, "doc").repartition(width, "a", "part").sortWithinPartitions("a", "part", F.desc("leads"))
    return store(grouped.select("a", "doc", "leads", "text").mapInPandas(compare, "a bigint, b bigint"), folder, "links")


def open_buckets(rows: DataFrame) -> DataFrame:
    """The rows of signatures whose documents are in several groups, ranked within each signature.

    Documents of small groups come first, so that those of the largest one hardly need to lead, and
    of equally large groups those with few rare shingles.
    """
    by_sig = Window.partitionBy("sig")
    counted = rows.withColumn("members", F.count("*").over(by_sig)).withColumn("alike", F.count("*").over(Window.partitionBy("sig", "group")))
    return counted.where("alike < members").withColumn("rank", F.row_number().over(by_sig.orderBy("alike", "rare", "doc"))).drop("members", "alike")


def led_pairs(buckets: DataFrame, leaders: int) -> DataFrame:
    """Pairs of different groups that may be linked: the first documents of a signature, each with all behind it."""
    lead = buckets.where(F.col("rank") <= leaders).select("sig", *[F.col(c).alias("lead_" + c) for c in ("doc", "n", "most", "rank", "group")])
    fits = (100 + PERCENT) * F.least("most", "lead_most") >= PERCENT * (F.col("n") + F.col("lead_n"))
    met = buckets.join(lead, "sig").where(fits & (F.col("rank") > F.col("lead_rank")) & (F.col("group") != F.col("lead_group")))
    return met.groupBy(F.col("lead_doc").alias("a"), F.col("doc").alias("b")).agg(F.count("*").alias("shared"))


def with_group(rows: DataFrame, doc: str, groups: DataFrame, name: str) -> DataFrame:
    """``rows`` with the group of a document, which is its own where it has no links."""
    known = groups.select(F.col("node").alias(doc), F.col("component").alias(name))
    return rows.join(known, doc, "left").withColumn(name, F.coalesce(name, doc))


def grown_groups(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after further links."""
    return groups if links.isEmpty() else connected_components(links.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))))


def link_documents(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of every row.

    The component is the smallest doc_id that links lead to. Null, empty and blank texts have no
    shingles and are linked with nothing. Rows with the same doc_id are one document, with the links
    of all their texts and the size of the largest; other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "similar-texts")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), present(F.col("text")).alias("text"))
    rows = store(signature_rows(texts), folder, "signatures")
    whole = rows.where("bits IS NOT NULL")
    copies = store(whole.join(whole.groupBy("sig").agg(F.min("doc").alias("first")), "sig").select("doc", "n", "first"), folder, "copies")
    # Of equal sets only the first document is compared with others.
    only_copies = copies.groupBy("doc").agg(F.bool_or(F.col("doc") == F.col("first")).alias("leads")).where("NOT leads").select("doc")
    buckets = rows.where("bits IS NULL").drop("bits").join(only_copies, "doc", "left_anti")
    buckets = store(open_buckets(buckets.withColumn("group", F.col("doc"))), folder, "shared-signatures")

    groups = spark.createDataFrame([], "node bigint, component bigint")
    leaders = 1
    while not buckets.isEmpty():
        near = store(near_pairs(led_pairs(buckets, leaders), whole), folder, f"near-{leaders}")
        if not near.isEmpty():
            # Each document first meets the one that it shares most signatures with. That joins most groups.
            best = near.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a"))
            groups = grown_groups(groups, linked_pairs(best, texts, f"{folder}/best-{leaders}"))
            apart = with_group(with_group(near.join(best, ["a", "b"], "left_anti"), "a", groups, "a_group"), "b", groups, "b_group")
            apart = store(apart.where("a_group != b_group").select("a", "b"), folder, f"apart-{leaders}")
            if not apart.isEmpty():
                groups = grown_groups(groups, linked_pairs(apart, texts, f"{folder}/rest-{leaders}"))
        # The leaders have met all others of their signatures.
        behind = with_group(buckets.where(F.col("rank") > leaders).drop("group", "rank"), "doc", groups, "group")
        buckets = store(open_buckets(behind), folder, f"open-{leaders}")
        leaders *= MORE

    joined = copies.join(groups.withColumnRenamed("node", "first"), "first", "left")
    sizes = joined.groupBy("doc").agg(F.max("n").cast("bigint").alias("n"), F.min(F.coalesce("component", "first")).alias("group"))
    return docs.select("doc_id", F.col("doc_id").cast("bigint").alias("doc")).join(sizes, "doc", "left").select(
        "doc_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_shingles"), F.coalesce("group", "doc").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without near-duplicates: of each component the one with the smallest doc_id stays."""
    extra = link_documents(docs).where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(extra, "doc_id", "left_anti").select(*docs.columns)


def corpus_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents in the whole corpus."""
    return link_documents(read_table(spark, root, "documents"))
