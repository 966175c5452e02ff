"""Deduplicate card transactions that are resent by replays and retries.

Streaming deduplication shuffles every row by transaction id. A retry loop can create a hot key
with a third of the traffic, so each task first reduces every Arrow batch to one row per id. That
step is stateless and needs no shuffle; the state store holds each id once.
"""

import logging
from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from cardsieve.functions.times import from_utc_ntz
from cardsieve.schemas import CARD_MESSAGE, ENVELOPE
from cardsieve.sinks.tables import append_batch
from cardsieve.sources.tables import read_or_empty
from cardsieve.streaming.routing import card_stream
from cardsieve.streaming.running import (
    ENDLESS,
    LANDING_SECONDS,
    StreamConfig,
    RunningTotals,
    held,
)

log = logging.getLogger(__name__)

DEFAULT_HORIZON = timedelta(hours=24)

# Part of the checkpoint layout: changing it breaks lookups of ids already in state.
STATE_BUCKETS = 1024

# Output schema. Excludes fields that identify the cardholder.
DEDUPLICATED_MESSAGE = StructType(
    [
        CARD_MESSAGE["transaction_id"],
        ENVELOPE["message_id"],
        ENVELOPE["received_at"],
        *(
            CARD_MESSAGE[name]
            for name in ("trans_date_trans_time", "merchant", "amt", "actual_is_fraud")
        ),
    ]
)


def _deduplicate_locally(messages_df: DataFrame) -> DataFrame:
    """Keep the earliest message for each transaction id within each Arrow batch."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.sort_by("received_at")
            row_indices = pa.table(
                {"id": batch["transaction_id"], "place": range(len(batch))}
            )
            first_indices = row_indices.group_by("id").aggregate([("place", "min")])
            yield batch.take(first_indices["place_min"].combine_chunks())

    return messages_df.mapInArrow(deduplicate_batches, messages_df.schema)


def _group_arrivals_by_id(arrivals_df: DataFrame) -> DataFrame:
    """Collect each id's arrival times, and the lowest message_id at each, per Arrow batch.

    All arrival times are kept because only the stateful step knows the watermark, and any of
    them may be the earliest one after it.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_arrival = (
                pa.table(batch).drop_null().group_by(["transaction_id", "arrival_ms"])
            )
            first_messages = by_arrival.aggregate([("message_id", "min")])
            by_id = first_messages.group_by("transaction_id", use_threads=False)
            aggregated = by_id.aggregate(
                [("arrival_ms", "list"), ("message_id_min", "list")]
            )
            aggregated = aggregated.select(
                ["transaction_id", "arrival_ms_list", "message_id_min_list"]
            )
            yield from aggregated.rename_columns(
                ["transaction_id", "times", "messages"]
            ).to_batches()

    output_schema = "transaction_id string, times array<long>, messages array<long>"
    return arrivals_df.mapInArrow(aggregate_batches, output_schema)


def pass_once(
    spark: SparkSession, topic: str, table: str, schedule: StreamConfig = ENDLESS
) -> StreamingQuery:
    """Append the first message of each transaction to a table, keeping ids in state indefinitely."""
    messages_df = card_stream(
        spark, topic, schedule, *DEDUPLICATED_MESSAGE.names
    ).select(*DEDUPLICATED_MESSAGE.names)
    deduplicated_df = _deduplicate_locally(messages_df).dropDuplicates(
        ["transaction_id"]
    )
    return schedule.append(deduplicated_df, table, LANDING_SECONDS)


def _deduplicate_within_horizon(arrivals_df: DataFrame, horizon_ms: int) -> DataFrame:
    """Deduplicate arrivals within the horizon and return the message_id of each one to emit.

    Arrival times are compared directly with the watermark, so the result does not depend on when
    Spark evicts state. Calling ``deduplicate_bucket`` costs far more than checking one id, so each
    state entry holds all tracked ids of a hash bucket, each with its last emitted arrival time.
    """

    def deduplicate_bucket(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], state: GroupState
    ):
        if state.hasTimedOut:
            state.remove()
            return
        watermark = state.getCurrentWatermarkMs()
        entries = zip(*state.get) if state.exists else ()
        emitted = {
            txn_id: arrival_ms
            for txn_id, arrival_ms in entries
            if arrival_ms + horizon_ms > watermark
        }
        earliest = {}
        for pdf in pdf_iter:
            for txn_id, arrival_times, message_ids in zip(
                pdf["transaction_id"], pdf["times"], pdf["messages"]
            ):
                last_emitted_ms = emitted.get(txn_id)
                if last_emitted_ms is not None and last_emitted_ms > watermark:
                    continue
                min_arrival_ms = (
                    watermark + 1
                    if last_emitted_ms is None
                    else last_emitted_ms + horizon_ms
                )
                for candidate in zip(arrival_times.tolist(), message_ids.tolist()):
                    if candidate[0] >= min_arrival_ms:
                        earliest[txn_id] = min(
                            candidate, earliest.get(txn_id, candidate)
                        )
        emitted |= {txn_id: arrival_ms for txn_id, (arrival_ms, _) in earliest.items()}
        if emitted:
            state.update((list(emitted), list(emitted.values())))
            state.setTimeoutTimestamp(max(emitted.values()) + horizon_ms)
        else:
            state.remove()
        if earliest:
            yield pd.DataFrame(
                {"message_id": [message_id for _, message_id in earliest.values()]}
            )

    return (
        _group_arrivals_by_id(arrivals_df)
        .withColumn("arrival", F.timestamp_millis(F.array_max("times")))
        .withColumn(
            "bucket", F.pmod(F.xxhash64("transaction_id"), F.lit(STATE_BUCKETS))
        )
        .withWatermark("arrival", f"{horizon_ms} milliseconds")
        .groupBy("bucket")
        .applyInPandasWithState(
            deduplicate_bucket,
            outputStructType="message_id long",
            stateStructType="transaction_ids array<string>, arrivals_ms array<long>",
            outputMode="append",
            timeoutConf=GroupStateTimeout.EventTimeTimeout,
        )
    )


def pass_once_within(
    spark: SparkSession,
    topic: str,
    output: str,
    schedule: StreamConfig = ENDLESS,
    horizon: timedelta = DEFAULT_HORIZON,
) -> StreamingQuery:
    """Deduplicate like ``pass_once`` into ``output/passed``, expiring ids after ``horizon``.

    A single watermark controls expiry and lateness: the latest arrival in all previous batches,
    minus the horizon. An id stays in state while its emitted message is after the watermark.
    Messages at or before the watermark can no longer be deduplicated and go to ``output/late``.
    For a new or expired id, a batch emits the earliest message that is not late and arrived at
    least one horizon after the last one emitted.
    """
    horizon_ms = horizon // timedelta(milliseconds=1)
    arrival_ms = F.unix_millis(from_utc_ntz(F.col("received_at")))
    messages_df = card_stream(
        spark, topic, schedule, *DEDUPLICATED_MESSAGE.names
    ).select(*DEDUPLICATED_MESSAGE.names)
    arrivals_df = messages_df.select(
        "transaction_id", "message_id", arrival_ms.alias("arrival_ms")
    )
    # Only ids and arrival times go through the stateful operator; full messages bypass it.
    emitted_df = _deduplicate_within_horizon(arrivals_df, horizon_ms).withColumn(
        "admits", F.lit(True)
    )
    combined_df = messages_df.unionByName(emitted_df, allowMissingColumns=True)
    totals = RunningTotals(spark, output)
    is_message = F.isnull("admits")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        max_arrival_ms = totals.before(batch_id).get("newest_arrival_ms", horizon_ms)
        is_late = arrival_ms <= max_arrival_ms - horizon_ms
        with held(batch_df):
            stats = batch_df.agg(
                F.count_if(is_message).alias("received"),
                F.count_if(~is_message).alias("passed"),
                F.count_if(is_late).alias("late"),
                F.greatest(F.max(arrival_ms), F.lit(max_arrival_ms)).alias("newest"),
            ).first()
            emitted_ids_df = batch_df.where(~is_message).select("message_id")
            deduplicated_df = batch_df.where(is_message).join(
                emitted_ids_df, "message_id", "left_semi"
            )
            for outcome, df in (
                ("passed", deduplicated_df),
                ("late", batch_df.where(is_late)),
            ):
                if stats[outcome]:
                    append_batch(
                        df.select(*DEDUPLICATED_MESSAGE.names),
                        f"{output}/{outcome}",
                        batch_id,
                    )
        counts = {name: stats[name] for name in ("received", "passed", "late")}
        totals.add(batch_id, counts, newest_arrival_ms=stats["newest"])
        log.info("Batch %d: %s; the others were resends", batch_id, counts)

    return schedule.start(
        combined_df.writeStream.foreachBatch(write_batch), output, LANDING_SECONDS
    )


def read_outcomes(spark: SparkSession, output: str) -> DataFrame:
    """Read the output of ``pass_once_within``, with ``outcome`` set to 'passed' or 'late'."""
    passed_df, late_df = (
        read_or_empty(spark, f"{output}/{outcome}", DEDUPLICATED_MESSAGE).withColumn(
            "outcome", F.lit(outcome)
        )
        for outcome in ("passed", "late")
    )
    return passed_df.union(late_df)
