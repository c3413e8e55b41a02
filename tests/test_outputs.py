"""Outputs without reference SQL: previews keep their promise, report files round-trip exactly."""

import glob
import os

from ledgerloom.plans import sales
from ledgerloom.plans.reports import write_report_files
from ledgerloom.sources.feeds import FEEDS, feed_lines


def test_preview_rows_are_feed_lines(spark, data_dir):
    root = f"{data_dir}/odd"
    rows = sales.feed_preview(spark, root).collect()
    for feed in FEEDS:
        mine = [(r.file_name, r.line_no, r.raw_data) for r in rows if r.feed == feed]
        lines = {(r.file_name, r.line_no, r.raw_data) for r in feed_lines(spark, root, feed).collect()}
        assert len(mine) == min(5, len(lines)) and len(set(mine)) == len(mine)
        assert set(mine) <= lines


def test_report_keeps_its_file_name(spark, scratch):
    """A repeated task replaces the file of a report instead of adding one; reports of an earlier run go."""
    old = spark.createDataFrame([(7, 1, "old")], "k int, line_no int, line string")
    new = spark.createDataFrame([(1, 2, "zweite Zeile: ü"), (1, 1, None), (2, 1, ""), (None, 1, "a\tb")], old.schema)
    for lines in (old, new):
        counts = {r.report_key: r.line_count for r in write_report_files(lines, "k", f"{scratch}/files").collect()}
    assert counts == {1: 2, 2: 1, None: 1}
    texts = {r.report_key: r.value for r in spark.read.text(f"{scratch}/files", wholetext=True).collect()}
    assert texts == {1: "\nzweite Zeile: ü\n", 2: "\n", None: "a\tb\n"}
    files = {os.path.basename(f) for f in glob.glob(f"{scratch}/files/*/*")}
    assert files == {"part-00000.txt"}
