"""Streaming aggregates over a landing folder: copies in later batches and restarts."""

import datetime


from chatlake.session import new_run_dir
from chatlake.sources.tables import CHAT_MESSAGES_SCHEMA
from chatlake.streaming import aggregates, late


def _rows(export_id, seqs, loaded):
    ts = datetime.datetime(2023, 1, 2, 9, 0)
    # Made-up stored messages for the test.
    return [(1, export_id, s, "2/1/23, 9:00 am", ts, "Asha", f"hello {s} example.com", loaded) for s in seqs]


def test_copies_in_later_batches_count_once(spark):
    run = new_run_dir(spark, "test_stream")
    day1 = datetime.datetime(2023, 1, 3, tzinfo=datetime.timezone.utc)
    day2 = datetime.datetime(2023, 1, 4, tzinfo=datetime.timezone.utc)
    first = spark.createDataFrame(_rows(7, range(5), day1), CHAT_MESSAGES_SCHEMA)
    # The second arrival repeats two rows of the first load (a retried load) and adds a new load.
    second = spark.createDataFrame(_rows(7, [1, 2], day1) + _rows(8, range(3), day2), CHAT_MESSAGES_SCHEMA)
    def job():
        aggregates.chat_stats(spark, f"{run}/landing", f"{run}/result", f"{run}/checkpoint")

    first.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    job()
    second.coalesce(1).write.mode("append").parquet(f"{run}/landing")
    job()
    job()
    got = {r.export_id: (r.messages, r.words, r.links) for r in aggregates.read_result(spark, f"{run}/result").collect()}
    assert got == {7: (5, 15, 5), 8: (3, 9, 3)}


def _land(spark, run, rows):
    spark.createDataFrame(rows, CHAT_MESSAGES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{run}/landing")


def test_exports_in_any_order_and_partly_written_batches(spark):
    run = new_run_dir(spark, "test_stream")

    def day(number):
        return datetime.datetime(2023, 1, number, tzinfo=datetime.timezone.utc)

    def job():
        aggregates.top_senders(spark, f"{run}/landing", f"{run}/result", f"{run}/checkpoint")

    _land(spark, run, _rows(1, range(4), day(20)))
    job()
    # What a batch left behind that stopped halfway: made-up rows that must not count.
    left = spark.createDataFrame([(1, 99, "Nobody")], "export_id long, seq long, sender string")
    left.write.parquet(f"{run}/result/messages/batch_id=1/part=0")
    # An export and a copy that arrive long after newer ones.
    _land(spark, run, _rows(2, range(3), day(2)) + _rows(1, [0, 3, 4], day(20)))
    job()
    got = sorted(map(tuple, aggregates.top_senders_result(spark, f"{run}/result").collect()))
    assert got == [(1, 1, "Asha", 5), (2, 1, "Asha", 3)]


def test_a_load_split_by_a_restart_has_one_watermark(spark):
    def row(seq, ts, loaded):
        # Made-up stored messages for the test.
        return (1, 1, seq, "", ts, "Asha", "hi", loaded.replace(tzinfo=datetime.timezone.utc))

    first, second = datetime.datetime(2023, 6, 1, 8), datetime.datetime(2023, 6, 1, 9)
    june, march, january = (datetime.datetime(2023, m, 1) for m in (6, 3, 1))
    loads = [[row(0, march, first)], [row(1, june, second)], [row(2, march, second), row(3, january, second)]]
    run = new_run_dir(spark, "test_late")
    for rows in loads:
        _land(spark, run, rows)
        late.daily_active_senders(spark, f"{run}/landing", f"{run}/state", f"{run}/checkpoint")
    got = sorted(map(tuple, late.daily_active_senders_result(spark, f"{run}/state").collect()))
    # The second load is judged by the first alone: only January is over 30 days behind March.
    assert got == [(1, march.date(), 2, 1), (1, june.date(), 1, 1)]
