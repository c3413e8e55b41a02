"""The document manifest against trees that are built node by node. All rows are made up."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerloom.llm import manifest
from tests.llm.test_operators import DOCS


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def root_of(nodes):
    while len(nodes) > 1:
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def test_blocks_give_the_same_root_as_one_tree():
    for size in [*range(1, 29), 81, 100, 242, 243]:
        leaves = [sha(str(k)) for k in range(size)]
        levels = next(n for n in range(9) if 3**n >= size)
        witnesses, root = manifest.append_all(leaves, levels)
        assert root == root_of(leaves)
        for own, witness in zip(leaves, witnesses):
            for step in witness:
                own = sha(step.replace("*", own))
            assert own == root and len(witness) == levels


def test_manifest_of_large_small_and_nameless_sources(spark):
    pick = random.Random(3)
    # One source needs several rounds of blocks; ids come in any order, one text is null, one repeats.
    rows = [(i, f"text {i}\nend", "en", "big", i) for i in pick.sample(range(10**12), 800)]
    rows += [(5, None, None, None, None), (6, "", "de", "é", 0), (6, "", "de", "é", 0), (9, "z", "de", "z", 1)]
    docs = spark.createDataFrame([(*r, "x", "y", 1) for r in rows], DOCS).repartition(5)
    altered = F.when(F.col("doc_id") % 2 == 0, manifest.leaf(text=F.lit("changed")))
    got = manifest.manifest(docs, altered=altered).withColumn("folded", manifest.folded(F.coalesce("altered", "leaf"), F.col("witness"))).collect()

    trees = {}
    for doc_id, text, lang, source, n in sorted(rows, key=lambda r: r[0]):
        trees.setdefault(source, []).append(leaf((doc_id, source, lang, n, text)))
    roots = {source: root_of(leaves) for source, leaves in trees.items()}
    whole = root_of([roots[s] for s in (None, "big", "z", "é")])
    assert sorted((r.leaf, r.subroot) for r in got) == sorted((name, roots[s]) for s, leaves in trees.items() for name in leaves)
    assert {r.root for r in got} == {whole}
    assert all((r.folded == whole) == (r.doc_id % 2 == 1) for r in got)


def test_no_documents(spark):
    assert manifest.manifest(spark.createDataFrame([], DOCS)).collect() == []
