"""Stored tables that later runs change: export files, repaired dates and monthly figures. All chats are made up for the tests."""

import os

import pytest

from chatlake.plans import dates, jobs, merge
from chatlake.plans import storage as ST
from tests.helpers import exports_df


def contents(path) -> dict[str, set[str]]:
    """The data files of each month partition."""
    return {m: {f for f in os.listdir(path / m) if f.endswith(".parquet")} for m in os.listdir(path) if m.startswith(ST.MONTH)}


def test_every_file_is_reported_and_a_second_run_changes_nothing(spark, tmp_path):
    files = {"chat-7-export-1.txt": "1/2/23, 9:00 am - A: hi\nthère\n1/2/23, 9:01 am - B joined\n".encode(), "chat-7-export-2.txt": b"",
             "chat-8-export-3.txt": b"1/2/23, 9:00 am - C: caf\xe9\n", "chat-8-export-4.txt": b"no header", "notes.md": b"1/2/23, 9:00 am - D: x"}
    uploads = tmp_path / "new uploads"
    uploads.mkdir()
    for name, data in files.items():
        (uploads / name).write_bytes(data)
    expected = [(1, 7, "ok", 2, 0, 1, 8 + 8), (2, 7, "empty", 0, 0, 0, 0), (3, 8, "invalid", 0, 0, 0, 0), (4, 8, "no_header", 0, 0, 0, 0)]
    for _ in range(2):
        assert sorted(map(tuple, jobs.ingest_export_files(spark, str(uploads), str(tmp_path / "out")).collect())) == expected
        assert spark.read.parquet(str(tmp_path / "out/messages")).count() == 2
        assert {r.export_id for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == {2, 3, 4}
        assert spark.read.parquet(str(tmp_path / "out/audit")).count() == 4


def test_only_affected_months_are_written(spark, tmp_path, monkeypatch):
    def rows(*texts):
        exports = exports_df(spark, list(texts))
        return ST.with_month(jobs.PA.parse_exports(exports)), exports

    path = tmp_path / "t"
    jan, feb, may = (f"1/{m}/20, 8:00 am - Ann: hi\n" for m in (1, 2, 5))
    ST.replace_exports(spark, rows(jan, feb, may)[0], str(path))
    before = contents(path)
    moved, exports = rows(may)
    # The run breaks off after the first write: nothing is lost, and the next run completes it.
    real = ST.overwrite_months
    with monkeypatch.context() as patch:
        def broken(*args):
            real(*args)
            raise KeyboardInterrupt

        patch.setattr(ST, "overwrite_months", broken)
        with pytest.raises(KeyboardInterrupt):
            ST.replace_exports(spark, moved, str(path), exports)
    assert {r.export_id for r in spark.read.parquet(str(path)).collect()} == {1, 2, 3}
    ST.replace_exports(spark, moved, str(path), exports)
    assert sorted((r.export_id, r.ts_month) for r in spark.read.parquet(str(path)).collect()) == [(1, "2020-05"), (2, "2020-02"), (3, "2020-05")]
    assert contents(path)["ts_month=2020-02"] == before["ts_month=2020-02"]


def test_month_first_exports_are_repaired_once(spark, tmp_path):
    headers = {1: ["3/4/21, 8:00 am", "3/25/21, 8:00 am"], 2: ["3/4/21, 8:00 am"], 3: ["3/25/21, 8:00 am", "25/3/21, 8:00 am"]}
    messages = spark.createDataFrame([(e, i, t) for e, times in headers.items() for i, t in enumerate(times)], "export_id long, seq long, ts_raw string")
    path = tmp_path / "t"
    ST.replace_exports(spark, ST.with_month(messages.withColumn("ts", dates.header_ts("ts_raw"))), str(path))
    files = None
    for _ in range(2):
        assert [r.export_id for r in dates.repair_dates(spark, str(path)).collect()] == [1]
        got = {(r.export_id, r.seq): (r.ts and f"{r.ts:%m-%d}", r.ts_month) for r in spark.read.parquet(str(path)).collect()}
        assert got == {(1, 0): ("03-04", "2021-03"), (1, 1): ("03-25", "2021-03"), (2, 0): ("04-03", "2021-04"), (3, 0): (None, "unknown"), (3, 1): ("03-25", "2021-03")}
        assert files in (None, contents(path))
        files = contents(path)


def test_repair_reads_the_messages_once_for_what_it_corrects(spark, tmp_path, monkeypatch):
    # Made-up headers; some are missing or no times, and some messages belong to no export.
    headers = [(1, 0, "3/25/21, 8:00 am"), (1, 1, None), (1, 1, None), (1, 2, "soon"), (2, 0, None), (None, 0, "3/25/21, 8:00 am"), (None, 1, "3/4/21, 8:00 am")]
    messages = spark.createDataFrame(headers, "export_id long, seq long, ts_raw string")
    path, tables, real = str(tmp_path / "t"), [], ST.table_stager
    ST.replace_exports(spark, ST.with_month(messages.withColumn("ts", dates.header_ts("ts_raw"))), path)

    def stager(spark, name):
        stage = real(spark, name)
        return lambda df: tables.append((name, df._jdf.queryExecution().optimizedPlan().toString().count("Relation ["))) or stage(df)

    monkeypatch.setattr(ST, "table_stager", stager)
    for _ in range(2):
        assert {r.export_id for r in dates.repair_dates(spark, path).collect()} == {1, None}
        got = sorted(((r.export_id, r.seq, r.ts and f"{r.ts:%m-%d}", r.ts_month) for r in spark.read.parquet(path).collect()), key=str)
        assert got == [
            (1, 0, "03-25", "2021-03"), (1, 1, None, "unknown"), (1, 1, None, "unknown"), (1, 2, None, "unknown"), (2, 0, None, "unknown"),
            (None, 0, None, "unknown"), (None, 1, "04-03", "2021-04"),
        ]
    # The first run finds the exports from the messages, then corrects these messages with the list of exports; the second only looks.
    assert [count for name, count in tables if name == "repair"] == [1, 2, 1]


def test_refresh_counts_only_changed_months_again(spark, tmp_path):
    history, figures = tmp_path / "history", tmp_path / "figures"
    stored = exports_df(spark, ["1/1/20, 8:00 am - Ann: hi\n1/2/20, 8:00 am - Ann: hi\n"])
    merge.create_history_table(jobs.PA.parse_exports(stored), str(history))
    ST.by_month(merge.month_figures(spark.read.parquet(str(history)))).write.partitionBy(ST.MONTH).parquet(str(figures))
    before = contents(figures)
    uploads = merge.upload_keys(exports_df(spark, ["1/2/20, 8:00 am - Ann: hi\n2/2/20, 8:00 am - Bob: a b\n"]))
    assert merge.refresh_months(spark, uploads, str(history), str(figures)) == 1
    got = spark.read.parquet(str(figures)).select(merge.MONTH_FIGURES).orderBy("month_num").collect()
    assert list(map(tuple, got)) == [(100, 2020, 1, 1, 0, 1, 1, 0, 0), (100, 2020, 2, 2, 1, 2, 3, 0, 0)]
    after = contents(figures)
    assert after["ts_month=2020-01"] == before["ts_month=2020-01"]
    assert merge.refresh_months(spark, uploads, str(history), str(figures)) == 0 and contents(figures) == after
    full = merge.month_figures(spark.read.parquet(str(history)))
    assert sorted(map(tuple, full.select(merge.MONTH_FIGURES).collect())) == list(map(tuple, got))
