"""Stored tables: reruns replace instead of duplicating, merges are idempotent,
reports write what they count, and plans stay on the JVM without products."""

import pytest
from pyspark.sql import functions as F

from chatlake.functions.text import half_even_percent
from chatlake.operators import parse as PA
from chatlake.operators import words as W
from chatlake.operators.common import stored_messages
from chatlake.plans import jobs, merge, queries as q, reports
from chatlake.plans.merge import create_history_table, merge_uploads, upload_keys
from chatlake.session import new_run_dir
from tests.helpers import exports_df, rows_of


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


def test_ingest_rerun_replaces(spark, folder):
    out = new_run_dir(spark, "test_ingest")
    exports = q.exports_table(spark, folder)
    first = jobs.store_parsed_exports(spark, exports, out).count()
    again = jobs.store_parsed_exports(spark, exports, out)
    assert again.count() == first == PA.parse_exports(exports).count()
    assert again.select("export_id", "seq").distinct().count() == first
    audit = spark.read.parquet(f"{out}/audit")
    assert audit.count() == exports.count()
    quarantined = {r.export_id for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert quarantined == {r.export_id for r in audit.where(F.col("total") == 0).collect()}


def test_merge_is_idempotent(spark, folder):
    out = new_run_dir(spark, "test_merge")
    cm, exports = q.messages_table(spark, folder), q.exports_table(spark, folder)
    create_history_table(cm, f"{out}/history")
    before = spark.read.parquet(f"{out}/history").count()
    added = merge_uploads(spark, upload_keys(exports), f"{out}/history")
    assert added > 0
    assert merge_uploads(spark, upload_keys(exports), f"{out}/history") == 0
    table = spark.read.parquet(f"{out}/history")
    assert table.count() == before + added
    assert table.select("chat_id", "ts_raw", "sender", "message", "occurrence").distinct().count() == table.count()
    delta = merge.upload_delta(cm, exports).agg(F.sum("new_messages")).first()[0]
    assert delta >= added


@pytest.mark.parametrize("build", [reports.whole_chat_tables, reports.sender_tables])
def test_report_tables_equal_the_analyses_of_their_names(spark, folder, build):
    base = stored_messages(q.messages_table(spark, folder), "sender", "ts", "message")
    stop = q.stop_table(spark, folder)
    tables = build(base, W.stop_list(stop, "chat"), W.stop_list(stop, "cloud"), lambda df: df)
    for name in (n for n in tables if "timeline" in n or "activity" in n or "sender" in n and "by_sender" not in n):
        alone = getattr(q, name)(spark, folder)
        assert dict(tables[name].dtypes) == dict(alone.dtypes), name
        assert rows_of(tables[name].select(alone.columns)) == rows_of(alone), name


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


PLANNED = sorted(
    n for n in dir(q)
    if not n.startswith("_") and callable(getattr(q, n)) and getattr(q, n).__module__ == q.__name__
    and n not in {"messages_table", "exports_table", "lines_table", "stop_table"}
)


@pytest.mark.parametrize("name", PLANNED)
def test_plans_stay_native(spark, folder, name):
    plan = getattr(q, name)(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in FORBIDDEN)


def test_reingesting_leaves_no_old_row_and_keeps_other_audits(spark, tmp_path):
    # Chat texts are made up for the test.
    first = "1/2/20, 8:00 am - Ann: hi\n"
    jobs.store_parsed_exports(spark, exports_df(spark, [first, first, "no header"]), str(tmp_path / "t"))
    moved = exports_df(spark, ["1/5/20, 8:00 am - Ann: hi\n", "no longer parses"])
    stored = jobs.store_parsed_exports(spark, moved, str(tmp_path / "t"))
    assert [(r.export_id, r.seq, r.ts.month) for r in stored.collect()] == [(1, 0, 5)]
    read = lambda name: {r.export_id for r in spark.read.parquet(str(tmp_path / "t" / name)).collect()}
    assert read("audit") == {1, 2, 3} and read("quarantine") == {2, 3}


def test_percentages_round_exact_ties_to_even(spark):
    rows = spark.createDataFrame([(23, 160), (1, 160), (3, 160), (1, 3), (0, 5), (5, 5)], "part long, whole long")
    assert [r[0] for r in rows.select(half_even_percent("part", "whole")).collect()] == [14.38, 0.62, 1.88, 33.33, 0.0, 100.0]
