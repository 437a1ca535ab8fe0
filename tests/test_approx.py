"""Approximate queries stay within their stated error of the exact answers."""

import pytest
from pyspark.sql import functions as F

from chatlake.functions import text as X
from chatlake.plans import queries as q
from chatlake.operators.common import stored_messages


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.01"


def close(est, exact):
    return abs(est - exact) <= max(0.05 * exact, 1)


def test_distinct_senders(spark, folder):
    cm = q.messages_table(spark, folder)
    exact = (
        cm.where(F.col("ts").isNotNull() & (F.col("sender") != "group_notification"))
        .groupBy("chat_id", F.year("ts").alias("year"), F.month("ts").alias("month_num"))
        .agg(F.countDistinct("sender").alias("n"))
    )
    got = {(r.chat_id, r.year, r.month_num): r.senders_est for r in q.approx_distinct_senders_by_month(spark, folder).collect()}
    want = {(r.chat_id, r.year, r.month_num): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    assert all(close(got[k], want[k]) for k in want)


def test_vocabulary(spark, folder):
    cm = q.messages_table(spark, folder)
    exact = cm.select("chat_id", F.explode_outer(X.lower_tokens("message")).alias("w")).groupBy("chat_id").agg(
        F.countDistinct("w").alias("n")
    )
    got = {r.chat_id: r.vocab_est for r in q.approx_vocabulary_size(spark, folder).collect()}
    want = {r.chat_id: r.n for r in exact.collect()}
    assert got.keys() == want.keys() and all(close(got[k], want[k]) for k in want)


def test_length_quantiles(spark, folder):
    lengths = stored_messages(q.messages_table(spark, folder), X.token_count("message").alias("n")).collect()
    per = {}
    for r in lengths:
        per.setdefault(r.export_id, []).append(r.n)
    for r in q.approx_message_length_quantiles(spark, folder).collect():
        values = sorted(per[r.export_id])
        n = len(values)
        assert r.messages == n
        for qq, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = (qq - 0.01) * n, (qq + 0.01) * n
            # 1-based positions holding the returned length; one must lie in the band.
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert any(lo - 1 <= p <= hi + 1 for p in positions)


def test_top_words(spark, folder):
    from chatlake.operators import words as W

    words = W.message_words(q._word_messages(spark, folder), q._chat_stop(spark, folder), ["export_id", "seq"])
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    total = sum(exact.values())
    got = {r.word: r.est_count for r in q.approx_top_words(spark, folder).collect()}
    assert {w for w, c in exact.items() if c >= 0.001 * total} <= got.keys()
    assert all(exact[w] >= 0.0005 * total and abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_error_bound_of_a_small_sketch(spark, folder):
    from chatlake.operators import approx as AP
    from chatlake.operators import words as W

    words = W.message_words(q._word_messages(spark, folder), q._chat_stop(spark, folder), ["export_id", "seq"])
    exact = {r.word: r["count"] for r in words.groupBy("word").count().collect()}
    total = sum(exact.values())
    tracked = 200
    got = {r.word: r.est_count for r in AP.approx_top_words(words, report=0.0, tracked=tracked).collect()}
    bound = 3.5 * total / tracked
    assert all(abs(exact[w] - est) <= bound for w, est in got.items())
    assert {w for w, c in exact.items() if c > bound} <= got.keys()
    assert len(got) < len(exact)


def test_no_words_no_frequent_words(spark):
    from chatlake.operators import approx as AP

    assert AP.approx_top_words(spark.createDataFrame([], "word string")).collect() == []
