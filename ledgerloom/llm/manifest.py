"""A Merkle manifest of documents: one root for a data set, and a witness for every document.

Each source has a tree whose nodes are joined in runs of three; the roots of the sources are the
leaves of one more tree. Nodes are appended from left to right in aligned blocks. Whenever a run
is complete, the witnesses of all leaves below it grow by the digests of their neighbours. Blocks
are independent Spark groups of bounded size; their roots are appended to the next round's
blocks in the same way, so a source of any size is spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.context import run_dir
from ledgerloom.operators.numbering import dense_number
from ledgerloom.sources.tables import store

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
#: Levels that one group builds, and so RUN ** LEVELS nodes a group.
LEVELS = 5
BLOCK = RUN**LEVELS
#: Stands in a witness for the digest of the node itself.
OWN = "*"


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf(**changed: Column) -> Column:
    """The digest of a document's fields, some of them perhaps replaced. A null differs from an empty text."""
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]))


def append_all(digests: Sequence[str], levels: int) -> tuple[list[list[str]], str]:
    """Append nodes one by one; return each one's witness and the root ``levels`` above them.

    A witness has an entry per level: the digests of the node's run, with ``OWN`` in its own place.
    """
    witnesses: list[list[str]] = [[] for _ in digests]
    open_runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]

    def append(level: int, node: tuple[str, int, int]) -> None:
        open_runs[level].append(node)
        if level < levels and len(open_runs[level]) == RUN:
            complete(level)

    def complete(level: int) -> None:
        run, open_runs[level] = open_runs[level], []
        names = [name for name, _, _ in run]
        for k, (_, first, end) in enumerate(run):
            step = "".join(names[:k]) + OWN + "".join(names[k + 1 :])
            for witness in witnesses[first:end]:
                witness.append(step)
        append(level + 1, (hashlib.sha256("".join(names).encode()).hexdigest(), run[0][1], run[-1][2]))

    for k, name in enumerate(digests):
        append(0, (name, k, k + 1))
    for level in range(levels):
        if open_runs[level]:
            complete(level)
    return witnesses, open_runs[levels][0][0]


def _append_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("at")
    size, levels = block["size"][0].as_py(), 0
    while levels < LEVELS and RUN**levels < size:
        levels += 1
    witnesses, top = append_all(block["digest"].to_pylist(), levels)
    return block.append_column("witness", pa.array(witnesses, pa.list_(pa.string()))).append_column("top", pa.array([top] * len(block), pa.string()))


def with_witnesses(nodes: DataFrame, folder: str) -> DataFrame:
    """``nodes`` with the ``witness`` and ``root`` of each.

    Needs ``tree``, ``at`` (the place in the tree, from 0), ``digest`` and ``size`` (nodes in the
    tree). Every round leaves one node in BLOCK, which the next round appends further up.
    """
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK).cast("bigint"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema) + ", witness array<string>, top string"
    built = store(nodes.groupBy("tree", "block").applyInArrow(_append_block, schema), folder, "level-0")
    if built.where(F.col("size") > BLOCK).isEmpty():
        return built.withColumnRenamed("top", "root").drop("block")
    tops = built.where(F.col("at") % BLOCK == 0).select("tree", F.col("block").alias("at"), F.col("top").alias("digest"), F.ceil(F.col("size") / BLOCK).alias("size"))
    above = with_witnesses(tops, f"{folder}/above").select("tree", F.col("at").alias("block"), F.col("witness").alias("_further"), "root")
    above = store(above, folder, "above-blocks")
    return built.join(above, ["tree", "block"]).withColumn("witness", F.concat("witness", "_further")).drop("_further", "top", "block")


def folded(start: Column, witness: Column) -> Column:
    """The root that a leaf's digest and its witness lead to."""
    return F.aggregate(witness, start, lambda below, step: digest(F.replace(step, F.lit(OWN), below)))


def neighbours_digest(witness: Column) -> Column:
    """One digest of all neighbours in a witness, from the leaf's run up to the root."""
    return digest(F.replace(F.array_join(witness, ""), F.lit(OWN), F.lit("")))


def manifest(docs: DataFrame, **carried: Column) -> DataFrame:
    """doc_id, ``leaf``, ``subroot`` (of its source), ``root`` and ``witness`` of every row.

    Leaves ascend by doc_id within a source; a null doc_id comes last, and rows that share an id go
    by their digest, so repeated rows are leaves of their own. A null source is a source, before all
    others. An empty table has no rows. ``carried`` adds columns worked out from ``docs``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "manifest")
    # A text key in the order of the sources that is never null.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), "doc_id", leaf().alias("digest"), *[c.alias(name) for name, c in carried.items()])
    placed = store(dense_number(leaves, [F.col("doc_id").asc_nulls_last(), "digest"], "at", ["tree"], start=0), folder, "leaves")
    sizes = store(placed.groupBy("tree").agg(F.count("*").alias("size")), folder, "sizes")
    own = with_witnesses(placed.join(sizes, "tree"), f"{folder}/sources")

    sources = own.where("at = 0").select(F.lit("").alias("tree"), F.col("tree").alias("of"), F.col("root").alias("digest"))
    top = dense_number(sources, ["of"], "at", start=0).withColumn("size", F.lit(sizes.count()).cast("bigint"))
    top = store(with_witnesses(top, f"{folder}/top").select(F.col("of").alias("tree"), F.col("witness").alias("_further"), F.col("root").alias("_root")), folder, "source-roots")
    return own.join(top, "tree").select(
        "doc_id", F.col("digest").alias("leaf"), F.col("root").alias("subroot"), F.col("_root").alias("root"),
        F.concat("witness", "_further").alias("witness"), *carried)
