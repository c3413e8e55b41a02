"""Landing newly arrived feed files into the raw tables, each file exactly once.

The file source records every file it has read in the checkpoint, and the Parquet file sink
commits each micro-batch through its own log, so across stops, restarts and files offered
again, every line of every file lands exactly once.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.streaming.files import file_lines_stream


def start_feed_landing(
    spark: SparkSession,
    pattern: str,
    name_root: str,
    raw_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the lines of new files matching ``pattern`` to the raw table at ``raw_dir``.
    With ``available_now`` the query processes what has arrived and stops; otherwise it keeps
    running and picks up files as they come."""
    lines = file_lines_stream(spark, pattern, name_root)
    writer = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(raw_dir)
