"""Personal data: fixed formats, and identifiers found through the words that introduce them.

Emails, IP addresses, card and phone numbers have formats of their own. They are the seeds of a
bootstrap. The words before a seed form a lexical pattern. A pattern that often introduces
seeds also vouches for the other number-like values that it introduces, and such a value vouches
for its other patterns. Spark scores this graph of patterns and values in a few rounds; values
with a high score are reported as kind ``id`` wherever a trusted pattern introduces them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import shared_dir
from ledgerloom.llm.columns import present, spans_text
from ledgerloom.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# A run of digits is tried from its first digit only: what fails there fails at every later one.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Values worth a look: four digits in a row, with the letters, digits, dashes and slashes around them.
DIGITS = re.compile(r"[0-9]{4,}")
VALUE = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-/")
#: Characters before a value in which its pattern (the last words) is looked for.
PATTERN_REACH = 48
WORDS = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their @ signs."""
    free = 0
    for m in DOMAIN.finditer(text) if "@" in text else ():
        start = m.start()
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            yield start, m.end()
            free = m.end()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def fixed_formats(text: str) -> list[tuple[int, int, int]]:
    """(start, index of kind, end) of every value with a format of its own."""
    found = [(a, 0, b) for a, b in emails(text)]
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := re.sub("[ -]", "", m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def introduction(text: str, start: int) -> str | None:
    """The pattern of a value: the last two words before it on its line, or the line's start and its only word."""
    _, cut, before = text[max(0, start - PATTERN_REACH):start].rpartition("\n")
    words = WORDS.findall(before.lower())
    if len(words) == 1 and (cut or start <= PATTERN_REACH):
        return "^ " + words[0]
    return " ".join(words[-2:]) if len(words) >= 2 else None


def other_values(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int]]:
    """Number-like values outside the spans already found."""
    free, k = 0, 0
    for m in DIGITS.finditer(text):
        if m.start() < free:
            continue
        start, end = m.span()
        while start > free and text[start - 1] in VALUE:
            start -= 1
        while end < len(text) and text[end] in VALUE:
            end += 1
        free = end
        while k < len(taken) and taken[k][2] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            yield start, end


def find_mentions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per row: spans with a fixed format, and every introduced value (pattern, value hash, seed)."""
    digest = lambda s: hashlib.blake2b(s.encode(), digest_size=16).hexdigest()
    for batch in batches:
        spans, mentions = [], []
        for text in batch["text"]:
            base = fixed_formats(text)
            spans.append([{"start": a, "kind": KINDS[k], "end": b} for a, k, b in base])
            seen = [(a, b, True) for a, _, b in base] + [(a, b, False) for a, b in other_values(text, base)]
            mentions.append([
                {"start": a, "end": b, "seed": seed, "pattern": pattern, "value": digest(text[a:b].lower())}
                for a, b, seed in seen if (pattern := introduction(text, a))])
        yield pd.DataFrame({"row": batch["row"], "doc_id": batch["doc_id"], "base": spans, "mentions": mentions})


def trusted_patterns(mentions: DataFrame, rounds: int = 3, min_values: int = 3, min_trust: float = 0.5) -> DataFrame:
    """Patterns and values with their trust, from (pattern, value, seed) mentions.

    Seeds have trust 1, other values start at 0. In each round a pattern's trust is the mean over
    its distinct values, with one untrusted value added so that rare patterns stay low; a value's
    trust is that of its best pattern. A pattern counts while at least ``min_values`` of its
    distinct values are trusted, whether they are seeds or were discovered in an earlier round.
    """
    edges = mentions.groupBy("pattern", "value").agg(F.max(F.col("seed").cast("double")).alias("seed")).checkpoint()

    def counting(scored: DataFrame) -> DataFrame:
        patterns = scored.groupBy("pattern").agg(
            (F.sum("trust") / (F.count("*") + 1)).alias("pattern_trust"), F.count_if(F.col("trust") >= min_trust).alias("trusted"))
        return patterns.where((F.col("trusted") >= min_values) & (F.col("pattern_trust") >= min_trust)).select("pattern", "pattern_trust")

    scored = edges.withColumn("trust", F.col("seed"))
    for _ in range(rounds):
        values = edges.join(counting(scored), "pattern").groupBy("value").agg(F.max("pattern_trust").alias("vouched"))
        scored = edges.join(values, "value", "left").select("pattern", "value", "seed", F.greatest("seed", "vouched").alias("trust")).checkpoint()
    return scored.join(counting(scored), "pattern").where((F.col("trust") >= min_trust) & (F.col("seed") == 0)).select("pattern", "value")


def find_private_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` (fixed formats) and ``spans`` (these and discovered ids) of every row.

    Offsets count code points, ends are exclusive. Null and empty texts have no spans, repeated
    rows keep their own, other columns are not read.
    """
    shared_dir(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = "struct<start:int,kind:string,end:int>"
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", present(F.col("text")).alias("text"))
    found = rows.mapInPandas(
        find_mentions,
        f"row bigint, doc_id {kind}, base array<{span}>, mentions array<struct<start:int,end:int,seed:boolean,pattern:string,value:string>>",
    ).checkpoint()
    mentions = found.where(F.size("mentions") > 0).select("row", F.inline("mentions"))
    discovered = (
        mentions.where(~F.col("seed")).join(trusted_patterns(mentions), ["pattern", "value"])
        .groupBy("row").agg(F.collect_list(F.struct("start", F.lit("id").alias("kind"), "end")).alias("ids"))
    )
    rank = F.create_map(*[F.lit(x) for pair in ((k, i) for i, k in enumerate((*KINDS, "id"))) for x in pair])
    ordered = F.sort_array(F.transform(F.concat("base", F.coalesce("ids", F.expr(f"CAST(array() AS array<{span}>)"))), lambda s: F.struct(
        s["start"].alias("start"), F.element_at(rank, s["kind"]).alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"))))
    return found.select("row", "doc_id", "base").join(discovered, "row", "left").select("doc_id", "base", ordered.alias("spans"))


def private_data_report(docs: DataFrame) -> DataFrame:
    """Counts and offsets of the personal data in each document."""
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint").alias(f"n_{k}")
    return find_private_data(docs).select(
        "doc_id", *map(count, KINDS), F.sha2(spans_text(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        spans_text(F.col("spans")).alias("spans"), count("id"))


def corpus_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in the whole corpus."""
    return private_data_report(read_table(spark, root, "documents"))
