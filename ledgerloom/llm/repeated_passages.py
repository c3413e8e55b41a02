"""Find and remove long passages that stand in more than one place, byte by byte.

Positions are suffixes that need sorting only by their first 400 bytes. They begin in buckets of
equal 16-byte starts. A bucket for twice the length follows from the buckets of a position and of
the one that many bytes later, and the finer buckets are used again in the next step. Buckets are
named by hashes of their text, so that all tasks name them alike and only counting needs a shuffle.

Of all positions of a text few need to be counted. The smallest 16-byte bucket near the start of a
passage is its anchor, in every place where the passage stands, and about thirty neighbouring
passages share one:

1. The bytes that all passages of an anchor cover are counted. Passages of an anchor whose bytes
   occur once are unique.
2. The bytes that its passages cover together are counted. If they occur again, all of its
   passages are repeated.
3. Only where some anchors of a bucket differ around the same middle, at the borders of repeated
   text, passages are counted one by one.

Counts are built up before they are shuffled, so a passage that stands in a third of all documents
is no heavier than others. What passes between the steps are hashes and positions, never texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import run_dir
from ledgerloom.llm.bit_tables import bit_table, seems_in
from ledgerloom.llm.columns import present
from ledgerloom.sources.tables import read_table, store

PASSAGE = 400
#: First bucket length, and the longest one reached by doubling it. Any length up to twice the
#: longest is named by two buckets that overlap.
GRAM, LONGEST = 16, 256
#: An anchor is one of the first REACH positions of its passages.
REACH = 64
MIDDLE = PASSAGE - REACH + 1
BYTE_NAMES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
MIX = 0x9E3779B97F4A7C15
#: Bytes that are worked on at once, to stay in the processor's cache, and the bits of their places.
PIECE, PLACE_BITS = 1 << 17, np.uint64(20)


class Anchors(NamedTuple):
    """The anchors of some texts: their text, first and last passage, and bucket names."""

    text: np.ndarray
    first: np.ndarray
    last: np.ndarray
    middle: np.ndarray
    whole: np.ndarray
    #: Names of all passages of the piece, and the place there of each anchor's first one.
    passages: np.ndarray
    place: np.ndarray


def spread_bits(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(31))) * np.uint64(MIX)
    return names ^ (names >> np.uint64(29))


def pieces(texts: list[bytes]) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined texts with each part's text number, offset in its text and length.

    A long text is cut into overlapping parts, so that every passage lies within one of them.
    """
    held, parts = 0, []
    for number, text in enumerate(texts):
        for offset in range(0, max(len(text) - PASSAGE + 1, 0), PIECE):
            part = text[offset : offset + PIECE + PASSAGE - 1]
            parts.append((part, number, offset))
            held += len(part)
            if held >= PIECE:
                yield b"".join(p[0] for p in parts), *np.array([(p[1], p[2], len(p[0])) for p in parts]).T
                held, parts = 0, []
    if parts:
        yield b"".join(p[0] for p in parts), *np.array([(p[1], p[2], len(p[0])) for p in parts]).T


def anchors(texts: list[bytes]) -> Iterator[Anchors]:
    """The anchors of all passages of the texts, piece by piece."""
    for joined, number, offset, length in pieces(texts):
        names, size = BYTE_NAMES[np.frombuffer(joined, np.uint8)], 1
        while size < LONGEST:
            names = names[:-size] * np.uint64(pow(MIX, size, 1 << 64)) + names[size:]
            size *= 2
            if size == GRAM:
                grams = names
        # The smallest name among the next REACH positions, the first one if several are equal.
        least = (spread_bits(grams) >> PLACE_BITS << PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        step = 1
        while step < REACH:
            least = np.minimum(least[:-step], least[step:])
            step *= 2

        ends = np.cumsum(length)
        room = np.ones(len(joined) + 1, bool)
        for end in ends:
            room[end - PASSAGE + 1 : end] = False
        starts = np.flatnonzero(room[: len(joined) - PASSAGE + 1])
        anchor = (least[starts] & np.uint64((1 << int(PLACE_BITS)) - 1)).astype(np.int64)
        new = np.flatnonzero((np.diff(anchor) != 0) | (np.diff(starts) != 1)) + 1
        first, last = starts[np.r_[0, new]], starts[np.r_[new - 1, len(starts) - 1]]
        at = anchor[np.r_[0, new]]
        twice = lambda here, there: spread_bits(names[here] * np.uint64(MIX) + spread_bits(names[there]))
        shape = ((at - first) * REACH + last - first).astype(np.uint64)
        part = np.searchsorted(ends, first, "right")
        inner = offset[part] - (ends - length)[part]
        yield Anchors(
            number[part], first + inner, last + inner, twice(at, at + MIDDLE - LONGEST),
            spread_bits(twice(first, last + PASSAGE - LONGEST) + shape), names, first)


def passage_names(found: Anchors, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every passage of the wanted anchors: its anchor, its start in the text and its name."""
    count = (found.last - found.first + 1)[wanted]
    owner = np.repeat(wanted, count)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    place = found.place[owner] + step
    return owner, found.first[owner] + step, spread_bits(found.passages[place] * np.uint64(MIX) + spread_bits(found.passages[place + PASSAGE - LONGEST]))


def place_hash(key: np.ndarray, start: np.ndarray) -> np.ndarray:
    return spread_bits(key.astype(np.uint64) + spread_bits(start.astype(np.uint64) + np.uint64(1)))


def signed(names: np.ndarray) -> np.ndarray:
    return names.view(np.int64)


def removed_runs(size: int, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the bytes that the passages at the marked starts cover."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], repeated, [False])).astype(np.int8)))
    starts, ends = edges[::2], edges[1::2] - 1 + PASSAGE
    apart = starts[1:] > ends[:-1]
    return starts[np.concatenate(([True], apart))[: len(starts)]], ends[np.concatenate((apart, [True]))[: len(ends)]]


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_bytes``, ``starts`` and ``ends`` of the removed bytes, and the bytes ``kept``.

    A byte is removed if a passage of PASSAGE bytes around it also starts anywhere else, in the same
    document or another. Texts count as UTF-8; null is empty, and shorter texts stay whole. Every
    row is a document, also one that repeats another's doc_id. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "repeated-passages")
    text = present(F.col("text"))
    texts = docs.select("doc_id", F.xxhash64("doc_id", text).alias("key"), text.cast("binary").alias("text"))
    long_texts = texts.where(F.length("text") >= PASSAGE).select("key", "text")

    def middles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for found in anchors(batch["text"].tolist()):
                yield pd.DataFrame({"middle": signed(found.middle)})

    counted = long_texts.mapInPandas(middles, "middle bigint").groupBy("middle").count().where("count > 1")
    repeated_middles = spark.sparkContext.broadcast(bit_table(counted, "middle"))

    def wholes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            for found in anchors(batch["text"].tolist()):
                at = np.flatnonzero(seems_in(repeated_middles.value, found.middle))
                yield pd.DataFrame({
                    "middle": signed(found.middle[at]), "whole": signed(found.whole[at]), "key": keys[found.text[at]],
                    "first": found.first[at], "last": found.last[at]})

    same = long_texts.mapInPandas(wholes, "middle bigint, whole bigint, key bigint, first bigint, last bigint").groupBy("middle", "whole").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "first", "last")).alias("one"))
    same = store(same, folder, "anchors")
    mixed = same.groupBy("middle").agg(F.count("*").alias("kinds")).where("kinds > 1").select("middle")
    borders = store(same.join(mixed, "middle", "left_semi").select("one.*", "n"), folder, "borders")

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"at": signed(place_hash(batch["key"].to_numpy(np.int64), batch["first"].to_numpy(np.int64)))})

    at_borders = spark.sparkContext.broadcast(bit_table(borders.select("key", "first").mapInPandas(hashes, "at bigint"), "at"))

    def single_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["key"].to_numpy(np.int64)
            for found in anchors(batch["text"].tolist()):
                likely = seems_in(repeated_middles.value, found.middle) & seems_in(at_borders.value, place_hash(keys[found.text], found.first))
                owner, start, name = passage_names(found, np.flatnonzero(likely))
                yield pd.DataFrame({"middle": signed(found.middle[owner]), "name": signed(name), "key": keys[found.text[owner]], "start": start})

    once = long_texts.mapInPandas(single_passages, "middle bigint, name bigint, key bigint, start bigint").groupBy("middle", "name").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start")).alias("one")).where("n = 1").select("one.*")

    # Anchors that are the only one of their kind: none of their passages is repeated, or, at a
    # border, those that were not found just once.
    alone = same.where("n = 1").select("middle", "one.*").join(mixed.withColumn("border", F.lit(True)), "middle", "left")
    marks = alone.select("key", F.array("first", "last").alias("span"), F.coalesce("border", F.lit(False)).alias("border"))
    ranges = marks.groupBy("key").agg(
        F.flatten(F.collect_list(F.when(~F.col("border"), F.col("span")))).alias("unique"), F.flatten(F.collect_list(F.when(F.col("border"), F.col("span")))).alias("border"))
    exceptions = store(ranges.join(once.groupBy("key").agg(F.collect_list("start").alias("once")), "key", "left"), folder, "exceptions")

    def remove(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            spans: dict[int, list] = {}
            for found in anchors(texts):
                at = np.flatnonzero(seems_in(repeated_middles.value, found.middle))
                for number, first, last in zip(found.text[at].tolist(), found.first[at].tolist(), found.last[at].tolist()):
                    spans.setdefault(number, []).append((first, last))
            starts, ends, kept = [[] for _ in texts], [[] for _ in texts], list(texts)
            exceptions = batch[["unique", "border", "once"]].to_numpy()
            for number, marked in spans.items():
                repeated = np.zeros(len(texts[number]), bool)
                for first, last in marked:
                    repeated[first : last + 1] = True
                unique, border, once = exceptions[number]
                for k in range(0, 0 if unique is None else len(unique), 2):
                    repeated[unique[k] : unique[k + 1] + 1] = False
                if border is not None and once is not None:
                    doubtful = np.zeros(len(repeated), bool)
                    for k in range(0, len(border), 2):
                        doubtful[border[k] : border[k + 1] + 1] = True
                    repeated[once[doubtful[once]]] = False
                a, b = removed_runs(len(repeated), repeated)
                starts[number], ends[number] = a, b
                kept[number] = b"".join(texts[number][x:y] for x, y in zip([0, *b.tolist()], [*a.tolist(), len(repeated)]))
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts], "starts": starts, "ends": ends, "kept": kept})

    return texts.join(exceptions, "key", "left").mapInPandas(
        remove, "doc_id bigint, n_bytes bigint, starts array<bigint>, ends array<bigint>, kept binary")


def removal_report(spark: SparkSession, root: str) -> DataFrame:
    """How much repeated text each document loses, and a digest of what stays."""
    lengths = F.zip_with("ends", "starts", lambda end, start: end - start)
    return without_repeats(read_table(spark, root, "documents")).select(
        "doc_id", "n_bytes", F.aggregate(lengths, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
