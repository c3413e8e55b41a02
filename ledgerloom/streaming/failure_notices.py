"""Failure notices issued continuously while examination requests stream in.

Each micro-batch decides its RESULT calls against the static subjects and students, numbers
the accepted ones after every result accepted by earlier batches, and writes its notices and
its accepted count under its own batch id. A replayed batch rewrites exactly its own files, so
result numbers neither repeat nor skip across stops and restarts. Calls must arrive in seq
order across micro-batches, as a request log does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.plans.exams import decided_results, notices
from ledgerloom.sources.tables import stored_table


def _accepted_before(spark: SparkSession, state_dir: str, batch_id: int) -> int:
    counts = stored_table(spark, f"{state_dir}/accepted")
    if counts is None:
        return 0
    total = counts.where(F.col("batch") < batch_id).agg(F.sum("n")).first()[0]
    return int(total or 0)


def start_failure_notice_stream(
    spark: SparkSession,
    calls: DataFrame,
    subjects: DataFrame,
    students: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing failure notices for the streaming ``calls`` to ``<state_dir>/notices``."""

    def process(batch: DataFrame, batch_id: int) -> None:
        first = _accepted_before(spark, state_dir, batch_id) + 1
        decided = decided_results(subjects, students, batch, first_result_id=first)
        n = decided.where(F.col("status") == "accepted").count()
        notices(decided).write.mode("overwrite").parquet(f"{state_dir}/notices/batch={batch_id}")
        spark.createDataFrame([(n,)], "n long").write.mode("overwrite").parquet(
            f"{state_dir}/accepted/batch={batch_id}"
        )

    writer = calls.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def notices_table(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every notice issued so far."""
    return spark.read.parquet(f"{state_dir}/notices").select("seq", "result_id", "student_id", "subject_id", "message")
