"""Conversations of a chat: runs of messages without a long silence between them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlake.functions.calendar import month_key
from chatlake.operators.blocks import with_previous

SILENCE_HOURS = 6


def answered(msgs: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Every message with what it answers: export_id, sender, last_sender, gap (seconds), starts and replies.

    A message more than `silence_hours` after the one before it starts a
    conversation. A reply is any other message that follows one of another
    sender. `msgs` has export_id, seq, ts and sender; rows without ts are left
    out. Exports are sorted month by month, never as a whole.
    """
    rows = msgs.where(F.col("ts").isNotNull()).select("export_id", "seq", "ts", "sender", month_key("ts").alias("block"))
    rows = with_previous(rows, ["export_id"], "block", ["ts", "seq"], F.struct("ts", "sender"))
    gap = F.expr("CAST(CAST(ts - previous.ts AS INTERVAL SECOND) AS BIGINT)")
    rows = rows.select("export_id", "sender", F.col("previous.sender").alias("last_sender"), gap.alias("gap"))
    starts = F.col("gap").isNull() | (F.col("gap") > silence_hours * 3600)
    return rows.withColumn("starts", starts).withColumn("replies", ~starts & (F.col("sender") != F.col("last_sender")))


def conversation_starters(msgs: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Per export and sender: messages, conversations started, replies and how quick they are; see `answered`."""
    return answered(msgs, silence_hours).groupBy("export_id", "sender").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("starts").alias("started"),
        F.count_if("replies").alias("replies"),
        F.median(F.when(F.col("replies"), F.col("gap") / 60)).alias("median_reply_minutes"),
    )


def page_rank(source: np.ndarray, target: np.ndarray, weight: np.ndarray, nodes: int, damping: float = 0.85, tolerance: float = 1e-12) -> np.ndarray:
    """The share of visits of each of `nodes` nodes, numbered from 0, by a random walk along weighted links."""
    out = np.bincount(source, weight, nodes)
    share, rank, change = weight / out[source], np.full(nodes, 1 / nodes), 1.0
    while change > tolerance:
        followed = damping * np.bincount(target, rank[source] * share, nodes)
        new = followed + (1 - followed.sum()) / nodes
        change, rank = np.abs(new - rank).sum(), new
    return rank


def reply_influence(msgs: DataFrame, silence_hours: int = SILENCE_HOURS) -> DataFrame:
    """Per export and sender: answers by others, by how many others, and PageRank over who answers whom.

    See `answered` for what a reply is. Spark counts the replies of every pair
    of senders; only these counts, which depend on the size of a chat group and not on
    its messages, meet in one task per export.
    """
    rows = answered(msgs, silence_hours)
    links = rows.groupBy("export_id", "sender", F.when(F.col("replies"), F.col("last_sender")).alias("to")).agg(F.count("*").alias("n"))

    def ranked(table: pa.Table) -> pa.Table:
        names = table["sender"].combine_chunks().dictionary_encode()
        links = table.filter(table["to"].is_valid())
        source, target = (np.array([index[s] for s in links[c].to_pylist()], int) for index in [{s: i for i, s in enumerate(names.dictionary.to_pylist())}] for c in ("sender", "to"))
        n, size = links["n"].to_numpy(), len(names.dictionary)
        return pa.table({
            "export_id": pa.array([table["export_id"][0].as_py()] * size, pa.int64()), "sender": names.dictionary,
            "answers": pa.array(np.bincount(target, n, size).astype(np.int64)), "answered_by": pa.array(np.bincount(target, minlength=size)),
            "influence": pa.array(page_rank(source, target, n, size)),
        })

    return links.groupBy("export_id").applyInArrow(lambda t: ranked(t), "export_id long, sender string, answers long, answered_by long, influence double")
