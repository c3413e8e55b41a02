"""Secret scan with corpus-wide ownership: who else holds the same credential?

Patterns find candidates in every text. Their hashes are counted over the whole corpus by
distinct documents and owners. A value that several owners hold is a widely copied example; a
value that one owner holds looks live. Keys in a provider's format are only reported when they
look live, because documentation is full of sample keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.context import shared_dir
from ledgerloom.llm.columns import present, spans_text
from ledgerloom.sources.tables import read_table

#: A named credential; group 1 is its value, which must have 8 characters or more.
ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 8
#: Cloud access ids of 16 characters or more, and runs of 32 hexadecimal digits or more.
ACCESS_ID = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: Keys that carry their provider's prefix.
PROVIDER_KEY = r"(?<![A-Za-z0-9])(?:gh[opsu]_|glpat-|xox[abp]-|sk_live_|npm_)[A-Za-z0-9_-]{16,}"


def matches(text: Column, pattern: str, kind: str, order: int, value_group: bool = False) -> Column:
    """Every match of ``pattern`` as (start, order, end, kind, value), from left to right.

    The text between matches and the matches themselves give the offsets.
    """
    found, between = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    value = (lambda m: F.regexp_extract(m, pattern, 1)) if value_group else (lambda m: m)

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["between"])
        end = start + F.length(pair["found"])
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(kind).alias("kind"), value(pair["found"]).alias("value"))
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(span)).alias("spans"))

    none = F.expr("CAST(array() AS array<struct<start:int,order:int,end:int,kind:string,value:string>>)")
    pairs = F.zip_with(found, F.slice(between, 1, F.size(found)), lambda m, b: F.struct(m.alias("found"), b.alias("between")))
    spans = F.aggregate(pairs, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda a: a["spans"])
    return F.when(text.rlike(pattern), spans).otherwise(none)


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by start and then by kind."""
    assigned = F.filter(matches(text, ASSIGNMENT, "assign", 0, value_group=True), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    return F.sort_array(F.concat(
        assigned, matches(text, ACCESS_ID, "access", 1), matches(text, HEX_RUN, "hex", 2), matches(text, PROVIDER_KEY, "provider", 3)))


def scan_secrets(docs: DataFrame, owner_col: str = "source", max_owners: int = 1) -> DataFrame:
    """doc_id and ``spans`` (start, order, end, kind, value_hash, owners, documents, live) of every row.

    A span is ``live`` if its value has at most ``max_owners`` owners; a null owner counts as one
    owner. Provider keys that are not live are left out. Null and empty texts have no spans, and
    repeated rows each keep their own. Only hashes of the values leave the scan.
    """
    shared_dir(docs.sparkSession)
    hashed = F.transform(candidates(present(F.col("text"))), lambda s: F.struct(
        s["start"].alias("start"), s["order"].alias("order"), s["end"].alias("end"), s["kind"].alias("kind"),
        F.sha2(s["value"].cast("binary"), 256).alias("value_hash")))
    # The texts are scanned once; the narrow table of spans is kept for the count and for the result.
    found = docs.select(
        "doc_id", present(F.col(owner_col).cast("string")).alias("owner"), hashed.alias("spans"), F.monotonically_increasing_id().alias("row"),
    ).checkpoint()
    single = found.where(F.size("spans") > 0).select("row", "doc_id", "owner", F.explode("spans").alias("span"))
    per_owner = single.groupBy(F.col("span.value_hash").alias("value_hash"), "owner", "doc_id").agg(F.lit(1).alias("one"))
    spread = (
        per_owner.groupBy("value_hash", "owner").agg(F.count("*").alias("documents"))
        .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    )
    judged = (
        single.withColumn("value_hash", F.col("span.value_hash")).join(spread, "value_hash")
        .withColumn("live", F.col("owners") <= max_owners)
        .where(F.col("live") | (F.col("span.kind") != "provider"))
        .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("span.start", "span.order", "span.end", "span.kind", "value_hash", "owners", "documents", "live"))).alias("judged"))
    )
    nothing = F.expr("CAST(array() AS array<struct<start:int,order:int,end:int,kind:string,value_hash:string,owners:bigint,documents:bigint,live:boolean>>)")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("judged", nothing).alias("spans"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and offsets of the secrets in each document, and how many of them look live."""
    count = lambda test: F.size(F.filter("spans", test)).cast("bigint")
    of_kind = lambda kind: count(lambda s: s["kind"] == kind).alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"] != "provider")
    return scan_secrets(docs).select(
        "doc_id", *map(of_kind, ("assign", "access", "hex")),
        F.sha2(spans_text(base).cast("binary"), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"),
        count(lambda s: s["live"]).alias("n_live"), count(lambda s: ~s["live"]).alias("n_copied"))


def corpus_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in the whole corpus, with sources as owners."""
    return secret_report(read_table(spark, root, "documents"))
