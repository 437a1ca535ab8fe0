"""How the messages of merges and reports are dealt out, so that their text is shuffled seldom."""

from pyspark.sql import functions as F
from chatlake.plans import merge, merged_files, reports
from chatlake.plans import storage as ST
from chatlake.sources.tables import CHAT_MESSAGES_SCHEMA

# Made-up messages: two chats with one export each.
MESSAGES = [(chat, 10 + chat, i, f"1/2/23, 4:{i % 60:02d} pm", "Ada", f"hello {i}\nthere") for chat in (1, 2) for i in range(80)]
COLUMNS = "chat_id long, export_id long, seq long, ts_raw string, sender string, message string"


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_merged_history_is_shuffled_once(spark):
    staged = []
    lines = merged_files.merged_lines(spark.createDataFrame(MESSAGES, COLUMNS), lambda df: staged.append(df) or df)
    assert plan(staged[0]).count("Exchange hashpartitioning") == 1
    assert lines.count() == 2 * len(MESSAGES)


def test_months_are_placed_without_reading_text(spark, tmp_path):
    # Made-up messages: two months, a message of three lines, one without a time, and one each without sender and text.
    rows = [
        (1, 1, 1, "1/2/23, 4:00 pm", "Ada", "a\n\nb"), (1, 1, 2, "1/3/23, 4:00 pm", "group_notification", "Bob left"), (1, 1, 3, "soon", "Ada", ""),
        (1, 1, 4, "1/2/23, 4:00 pm", None, "c"), (1, 1, 5, "1/2/23, 5:00 pm", "Ada", None), (1, 2, 9, "1/2/23, 4:00 pm", "Ada", "a\n\nb"),
    ]
    lines = merged_files.merged_lines(spark.createDataFrame(rows, COLUMNS), ST.table_stager(spark, "test"))
    assert [r.line for r in lines.orderBy("line_no").collect()] == ["1/2/23, 4:00 pm - Ada: a", "", "b", "1/3/23, 4:00 pm - Bob left", "soon - Ada: "]
    assert [r.line_no for r in lines.orderBy("line_no").collect()] == [1, 2, 3, 4, 5]
    read = [scan.split("\n")[0] for scan in plan(lines).split("ReadSchema: ")[1:]]
    assert len(read) == 2 and sum("message" in columns for columns in read) == 1


def test_merging_compares_only_uploaded_chats(spark, tmp_path, monkeypatch):
    staged = []
    monkeypatch.setattr(ST, "table_stager", lambda *_: lambda df: staged.append(df) or df)
    rows = spark.createDataFrame(MESSAGES, COLUMNS).withColumn("ts", F.lit(None).cast("timestamp_ntz"))
    merge.create_history_table(rows, f"{tmp_path}/history")
    uploads = rows.where("chat_id = 1").withColumns({"occurrence": F.lit(1).cast("long"), "message": F.when(F.col("seq") > 0, F.col("message")).otherwise("new")})
    uploads = uploads.withColumn("ts", merge.header_ts("ts_raw"))
    assert [r.message for r in merge.new_messages(spark, uploads, f"{tmp_path}/history").collect()] == ["new"]
    assert "LeftSemi" in plan(staged[-1])


def test_report_stores_each_export_in_one_place(spark, tmp_path):
    rows = spark.createDataFrame(MESSAGES, COLUMNS).withColumns({"ts": F.lit(None).cast("timestamp_ntz"), "loaded_at": F.lit(None).cast("timestamp")})
    rows.select(CHAT_MESSAGES_SCHEMA.names).write.parquet(f"{tmp_path}/chat_messages.parquet")
    spark.createDataFrame([("the", "chat")], "word string, list_name string").write.parquet(f"{tmp_path}/stop_words.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        files = lambda base, *_: {"files": base.select("export_id", F.input_file_name().alias("file")).distinct()}
        assert reports._run(spark, str(tmp_path), "report", files).first().rows == 2
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
