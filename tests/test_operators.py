import random

import pytest
from pyspark.sql import functions as F
from ledgerloom.operators.numbering import dense_number
from ledgerloom.operators.scan import neighbours, running_last, running_sum


def _skewed_rows(n, seed):
    rnd = random.Random(seed)
    rows = []
    for seq in rnd.sample(range(1, 10 * n), n):
        key = 7 if rnd.random() < 0.4 else rnd.choice([1, 2, 3, None])
        val = None if rnd.random() < 0.1 else rnd.randint(-5, 9)
        rows.append((seq, key, val))
    return rows


def test_dense_number_matches_sorting(spark):
    rows = _skewed_rows(400, 1)
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    got = {r.seq: r.n for r in dense_number(df, ["seq"], "n", num_partitions=5).collect()}
    want = {s: i + 1 for i, s in enumerate(sorted(r[0] for r in rows))}
    assert got == want
    per = {(r.k, r.seq): r.n for r in dense_number(df, [F.col("v").asc_nulls_last(), "seq"], "n", partition_by=["k"], start=7).collect()}
    for k in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == k), key=lambda r: (r[2] is None, r[2] if r[2] is not None else 0, r[0]))
        assert [per[(k, r[0])] for r in mine] == list(range(7, 7 + len(mine)))


@pytest.mark.parametrize("chunks", [3, 6, 50])
def test_running_scans_match_brute_force(spark, chunks):
    # With 3 chunks only the key holding 40% of rows is split; with 6 every key is; with 50
    # keys are split into many small chunks.
    rows = [r for r in _skewed_rows(300, 2) if r[1] is not None]
    df = spark.createDataFrame(rows, "seq long, k long, v long")
    s = {r.seq: (r.s, r.n, r.low) for r in running_sum(df, "k", "seq", "v", "s", "n", chunks=chunks, lowest_col="low").collect()}
    last = {r.seq: r.last for r in running_last(df, "k", "seq", "v", "last", chunks=chunks).collect()}
    nxt = {r.seq: r.nxt for r in running_last(df, "k", "seq", "v", "nxt", descending=True, chunks=chunks).collect()}
    both = {r.seq: (r.p, r.q) for r in neighbours(df, "k", "seq", "v", "p", "q", chunks=chunks).collect()}
    assert both == {s_: (last[s_], nxt[s_]) for s_ in last}
    for k in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == k), key=lambda r: r[0])
        total, nulls, prev, low = 0, 0, None, None
        for i, (seq, _, v) in enumerate(mine):
            total += v or 0
            nulls += v is None
            assert s[seq] == (total, nulls, low)
            low = total if low is None else min(low, total)
            assert last[seq] == prev
            if v is not None:
                prev = v
            later = [r[2] for r in mine[i + 1:] if r[2] is not None]
            assert nxt[seq] == (later[0] if later else None)


def sequential_ledger(opening, moves):
    """Plain one-move-at-a-time model of the guarded ledger."""
    balance = dict(opening)
    out = {}
    for seq, pid, typ, qty in sorted(moves):
        if pid is None or pid not in opening:
            out[seq] = ("refused", "NO_DATA_FOUND", None, None)
            continue
        b = balance[pid]
        if typ not in ("IN", "OUT"):
            out[seq] = ("refused", "-20001", b, b)
            continue
        delta = None if qty is None else (qty if typ == "IN" else -qty)
        if b is None or delta is None:
            out[seq] = ("accepted", None, b, None)
            balance[pid] = None
        elif b + delta < 0:
            out[seq] = ("refused", "-20002", b, b)
        else:
            out[seq] = ("accepted", None, b, b + delta)
            balance[pid] = b + delta
    return out


def test_scans_on_empty_input(spark):
    df = spark.createDataFrame([], "seq long, k long, v long")
    assert running_sum(df, "k", "seq", "v", "s", "n").count() == 0
    assert running_last(df, "k", "seq", "v", "l").count() == 0
    assert dense_number(df, ["seq"], "n").count() == 0
