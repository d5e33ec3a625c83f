"""Shared sessions closed by idle time, as a continuous job.

The state holds the rows of the sessions still open; they are put before the
rows that come next.  Arrival time is the job's clock; open sessions have a
timer at ``last + gap``, so an idle session closes and is emitted even when
the user sends nothing more.  A row more than ``gap`` after the last one
closes the open session and starts a new one.  Users are dealt into groups
that share one state and one timer, as a call for each user would cost far
more than its few rows.  Sessions still open when the input ends are read
from the checkpoint's state.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from eventflow.plans.clickstream import ACTIONS
from eventflow.session import job_folder
from eventflow.sources.tables import ARRIVAL_ORDER, read_table
from eventflow.streaming.replay import replay

SESSION_SCHEMA = "user_id BIGINT, session_start TIMESTAMP, session_end TIMESTAMP, n_rows BIGINT, items STRING"
STATE_SCHEMA = "user_id ARRAY<BIGINT>, arrival_us ARRAY<BIGINT>, seq ARRAY<BIGINT>, items ARRAY<STRING>"
ROW = ["user_id", "arrival_us", "seq", "item_id"]
USER_GROUPS = 1024  # part of the state's key, so a checkpoint is bound to it


def session_function(gap_us: int, processing_time: bool = False):
    """Sessions of the users of one group; with ``processing_time`` a timer closes all that the group has open."""

    def step(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        frames = [pd.DataFrame(dict(zip(ROW, state.get, strict=True)))] if state.exists else []
        if not state.hasTimedOut:
            frames += [b.assign(arrival_us=b["arrival"].astype("datetime64[us]").astype("int64"))[ROW] for b in batches]
        rows = pd.concat(frames).sort_values(["user_id", "arrival_us", "seq"], kind="stable")
        nobody = rows["user_id"].isna().any()  # rows without a user have a group of their own
        users = rows["user_id"].fillna(0).to_numpy("int64")
        times = rows["arrival_us"].to_numpy("int64")
        items = np.where(rows["item_id"].isna(), "", rows["item_id"]).tolist()

        first = np.flatnonzero(np.r_[True, (np.diff(users) != 0) | (np.diff(times) > gap_us)])
        end = np.r_[first[1:], len(rows)]
        due = (times[end - 1] + gap_us) // 1000 + 1
        followed = np.r_[users[first[1:]] == users[first[:-1]], False]
        timed_out = state.hasTimedOut if processing_time else due <= state.getCurrentWatermarkMs()
        closed = followed | timed_out

        held = np.repeat(~closed, end - first)
        if held.any():
            kept = users[held].tolist()
            seqs = [None if pd.isna(v) else int(v) for v in rows["seq"][held]]
            state.update(([None] * len(kept) if nobody else kept, times[held].tolist(), seqs, [v for v, h in zip(items, held) if h]))
            if processing_time:
                state.setTimeoutDuration(gap_us // 1000)
            else:
                state.setTimeoutTimestamp(int(due[~closed].min()))
        elif state.exists:
            state.remove()
        first, end = first[closed], end[closed]
        if len(first):
            yield pd.DataFrame({
                "user_id": pd.array([None] * len(first) if nobody else users[first], dtype="Int64"),
                "session_start": times[first].astype("datetime64[us]"),
                "session_end": (times[end - 1] + gap_us).astype("datetime64[us]"),
                "n_rows": end - first,
                "items": ["\t".join(items[a:b]) for a, b in zip(first, end)],
            })

    return step


def run_sessions(rows: DataFrame, folder: str, gap_s: int = 5, trigger_once: bool = False) -> None:
    group = F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(USER_GROUPS))).otherwise(-1)
    sessions = (
        rows.withColumn("item_id", F.col("item_id").cast("string"))  # a number next to a NULL would lose digits in pandas
        .withWatermark("arrival", "0 seconds")
        .withColumn("users", group)
        .groupBy("users")
        .applyInPandasWithState(session_function(gap_s * 1_000_000), SESSION_SCHEMA, STATE_SCHEMA, "append",
                                GroupStateTimeout.EventTimeTimeout)
    )
    writer = sessions.writeStream.format("parquet").option("checkpointLocation", folder + "/checkpoint")
    writer = writer.trigger(once=True) if trigger_once else writer.trigger(availableNow=True)
    writer.start(folder + "/sessions").awaitTermination()


def start_live_sessions(rows: DataFrame, folder: str, gap_s: int = 5, trigger: str = "1 second"):
    """Run the session job on a live stream, closing sessions on processing time.

    ``rows`` carry ``arrival`` as the time each row reached the stream.  A
    session whose user sends nothing for ``gap_s`` seconds of processing time
    is closed and emitted by a timer, even when no new input comes.  Returns
    the running query.
    """
    sessions = rows.withColumn("item_id", F.col("item_id").cast("string")).groupBy("user_id").applyInPandasWithState(
        session_function(gap_s * 1_000_000, processing_time=True), SESSION_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.ProcessingTimeTimeout,
    )
    return (
        sessions.writeStream.format("parquet")
        .option("checkpointLocation", folder + "/checkpoint")
        .trigger(processingTime=trigger)
        .start(folder + "/sessions")
    )


def open_sessions(spark: SparkSession, folder: str, gap_s: int = 5) -> DataFrame:
    """Sessions still open in the job's state: they close at end of input."""
    state = spark.read.format("statestore").load(folder + "/checkpoint").select("value.groupState.*")
    rows = state.select(F.posexplode(F.arrays_zip("user_id", "arrival_us", "items"))).select("pos", "col.*")
    # a user has one open session at most
    return rows.groupBy("user_id").agg(
        F.timestamp_micros(F.min("arrival_us")).alias("session_start"),
        F.timestamp_micros(F.max("arrival_us") + gap_s * 1_000_000).alias("session_end"),
        F.count(F.lit(1)).alias("n_rows"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("pos", "items"))), lambda x: x["items"]), "\t").alias("items"),
    )


def session_join_arrival_stream(spark: SparkSession, base: str, chunks: int = 4, run_id: str | None = None) -> DataFrame:
    """Sessions of views and actions per user, closed after 5 s without arrivals, from the stream in arrival order."""
    folder = job_folder(spark, "session_join_arrival", run_id)

    def consume(clicks: DataFrame) -> None:
        rows = clicks.where((F.col("behavior") == "pv") | F.col("behavior").isin(ACTIONS))
        run_sessions(rows.select("user_id", "item_id", "arrival", "seq"), folder)

    replay(read_table(spark, base, "user_behavior"), ARRIVAL_ORDER["user_behavior"], folder + "/input", chunks, consume)
    closed = spark.read.schema(SESSION_SCHEMA).parquet(folder + "/sessions")
    return closed.unionByName(open_sessions(spark, folder))
