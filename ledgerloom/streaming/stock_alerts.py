"""Low-stock alerts raised continuously while movement requests stream in.

The guarded ledger runs incrementally: each product's balance lives in Spark's state store
(``applyInPandasWithState`` keyed by product), every micro-batch applies that product's new
moves in seq order under the overdraft guard, and alerts leave through a Parquet file sink.
Balances and progress sit in the checkpoint, so a restart neither repeats nor loses an alert.
Moves must arrive in seq order across micro-batches, as a request log does.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerloom.functions.rules import LOW_STOCK_ALERT_BELOW

_OUT = "seq long, product_id long, new_quantity long"
_STATE = "balance long, balance_is_null boolean"


def _apply(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    pdf = pd.concat(list(pdfs)).sort_values("seq")
    if state.exists:
        bal, is_null = state.get
        balance = None if is_null else int(bal)
    else:
        balance = None if pdf["no_opening"].iloc[0] else int(pdf["opening"].iloc[0])
    seqs, news = [], []
    for seq, delta, unknown in zip(pdf["seq"], pdf["delta"], pdf["unknown"]):
        if balance is None or unknown:
            balance = None
        elif balance + int(delta) >= 0:
            balance = balance + int(delta)
        else:
            continue
        if balance is not None and balance < LOW_STOCK_ALERT_BELOW:
            seqs.append(int(seq))
            news.append(balance)
    state.update((0 if balance is None else balance, balance is None))
    yield pd.DataFrame({"seq": seqs, "product_id": [key[0]] * len(seqs), "new_quantity": news}, dtype="int64")


def start_stock_alert_stream(
    moves: DataFrame,
    products: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start writing low-stock alerts for the streaming ``moves`` against static ``products``."""
    p = products.select("product_id", F.col("quantity").alias("opening"))
    valid = moves.where(F.col("movement_type").isin("IN", "OUT")).join(p, "product_id", "inner")
    signed = F.when(F.col("movement_type") == "IN", F.col("quantity")).otherwise(-F.col("quantity"))
    steps = valid.select(
        "product_id", "seq", F.coalesce(signed, F.lit(0)).alias("delta"), signed.isNull().alias("unknown"),
        F.coalesce("opening", F.lit(0)).alias("opening"), F.col("opening").isNull().alias("no_opening"))
    alerts = steps.groupBy("product_id").applyInPandasWithState(
        _apply, _OUT, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    out = alerts.withColumn(
        "message",
        F.concat(
            F.lit("⚠ Low stock warning for Product ID "), F.col("product_id").cast("string"),
            F.lit(". Current quantity is "), F.col("new_quantity").cast("string"),
        ),
    )
    writer = out.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(sink_dir)
