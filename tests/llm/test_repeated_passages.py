"""Repeated passages against counting every passage. All texts are made up."""

import collections
import random
import re

from ledgerloom.llm import repeated_passages
from tests.llm.test_operators import documents, prose

LENGTH = repeated_passages.PASSAGE


def expected(texts):
    """The bytes that stay of each text, and the removed runs."""
    count = collections.Counter(t[i : i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    for t in texts:
        covered = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if count[t[i : i + LENGTH]] > 1:
                covered[i : i + LENGTH] = b"x" * LENGTH
        yield bytes(b for b, c in zip(t, covered) if not c), [m.span() for m in re.finditer(b"x+", bytes(covered))]


def test_every_repeated_byte_goes_and_no_other(spark):
    pick = random.Random(8)
    shared = [prose(seed, 120) for seed in range(4)]
    exact = prose(50, 200)[:LENGTH]
    texts = [None, "", "short", exact[:-1], "a" + exact + "b", "c" + exact + "d", exact[1:] + "e", "-" * 900, "xy" * 350, "é" * 250]
    for seed in range(40):
        # Parts of shared texts of any length, between words of one's own; some with a letter changed.
        part = pick.choice(shared)[pick.randint(0, 300) :]
        at = pick.randrange(len(part))
        texts.append(prose(100 + seed, pick.randint(0, 60)) + part[:at] + pick.choice(["#", part[at]]) + part[at + 1 :] + prose(200 + seed, 20))
    texts += [texts[-1]] * 3
    # Longer than the parts in which texts are worked on, with a repeat across the border of two.
    long = prose(999, 26_000)
    border = repeated_passages.PIECE
    texts += [long, long[border - 700 : border + 500]]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    raw = [(t or "").encode() for t in texts]
    for k, (kept, runs) in enumerate(expected(raw)):
        assert (bytes(got[k].kept), list(zip(got[k].starts, got[k].ends)), got[k].n_bytes) == (kept, runs, len(raw[k])), k


def test_repeated_rows_and_no_rows(spark):
    twice = documents(spark, [prose(5, 150), prose(6, 150)])
    twice = twice.unionByName(twice.where("doc_id = 1"))
    assert sorted((r.doc_id, len(r.kept) == 0) for r in repeated_passages.without_repeats(twice).collect()) == [(0, False), (1, True), (1, True)]
    assert repeated_passages.without_repeats(twice.limit(0)).collect() == []
