"""Parsing chat export text into the message table.

An export is plain text of records `d/M/yy, h:mm am - Sender: body`; a record
runs to the next header, so bodies can span lines, and text before the first
header is a preamble. Each file is parsed independently inside one task with
built-in regex and array functions (no shuffle); very large exports that
arrive one line per row are parsed by `parse_export_lines` without ever
holding a whole file in one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatlake.functions import patterns as P
from chatlake.functions.headers import header_ts, raw_header
from chatlake.functions.text import NOTIFICATION

BOM = "\ufeff"
MESSAGE_COLUMNS = ["export_id", "chat_id", "seq", "ts_raw", "ts", "sender", "message"]


def _drop_bom(content: Column) -> Column:
    return F.regexp_replace(content, "^\ufeff", "")


def _records(exports: DataFrame, content: Column, header: str, keep: list[str]) -> DataFrame:
    """(keep..., seq, header, body): headers paired with the text up to the next one."""
    headers = F.regexp_extract_all(content, F.lit(header), 0)
    parts = F.split(content, header, -1)
    bodies = F.slice(parts, 2, F.size(headers))
    pairs = F.zip_with(headers, bodies, lambda h, b: F.struct(h.alias("header"), b.alias("body")))
    return exports.select(*keep, F.posexplode(pairs).alias("seq", "rec")).select(
        *keep, F.col("seq").cast("long").alias("seq"), F.col("rec.header").alias("header"), F.col("rec.body").alias("body")
    )


def split_sender(rest: Column) -> tuple[Column, Column]:
    """Default sender split of a record body (after the separator and line end are removed)."""
    has_sender = rest.rlike(P.SENDER_SPLIT)
    sender = F.when(has_sender, F.regexp_extract(rest, P.SENDER_SPLIT, 1)).otherwise(F.lit(NOTIFICATION))
    message = F.when(has_sender, F.regexp_extract(rest, P.SENDER_SPLIT, 2)).otherwise(rest)
    return sender, message


def clean_body(body: Column) -> Column:
    """Drop a leading ' - ' and one final LF or CRLF."""
    return F.regexp_replace(F.regexp_replace(body, r"^ - ", ""), r"\r?\n\z", "")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Default parse of `(export_id, chat_id, content)` into the message table.

    One leading byte-order mark is dropped; headers count only at line starts;
    ts is read day first (year 2000 + yy, 12-hour clock) and is null when the
    header is not a valid date; the separator and one final line end are
    removed; a body with a colon plus white space after its first character
    has a sender, anything else is a `group_notification`.
    """
    recs = _records(exports, _drop_bom(F.col("content")), P.HEADER_AT_LINE_START, ["export_id", "chat_id"])
    rest = clean_body(F.col("body"))
    sender, message = split_sender(rest)
    return recs.select(
        "export_id", "chat_id", "seq",
        raw_header(F.col("header")).alias("ts_raw"),
        header_ts(F.col("header")).alias("ts"),
        sender.alias("sender"),
        message.alias("message"),
    )


def parse_exports_compat(exports: DataFrame) -> DataFrame:
    """Parse the way the legacy single-export parser did, quirks included, to match legacy figures.

    Headers match anywhere (also a date quoted inside a message); bodies keep
    the leading ' - ' and their line ends; the sender is the text before the
    first colon plus white space; when the remaining text has another such
    colon the message becomes empty.
    """
    recs = _records(exports, F.col("content"), P.HEADER_ANYWHERE, ["export_id"])
    body = F.col("body")
    has_sender = body.rlike(P.LATER_COLON)
    rest = F.regexp_extract(body, P.SENDER_SPLIT, 2)
    sender = F.when(has_sender, F.regexp_extract(body, P.SENDER_SPLIT, 1)).otherwise(F.lit(NOTIFICATION))
    message = F.when(has_sender, F.when(rest.rlike(P.LATER_COLON), F.lit("")).otherwise(rest)).otherwise(body)
    return recs.select(
        "export_id", "seq",
        raw_header(F.col("header")).alias("ts_raw"),
        header_ts(F.col("header")).alias("ts"),
        sender.alias("sender"),
        message.alias("message"),
    )


def parse_audit(exports: DataFrame) -> DataFrame:
    """Per export row: default records (`total`) and those without a valid time (`unparsed`).

    Computed per row from the header array, so empty files and files with no
    header get their row (0, 0) without any join or shuffle.
    """
    headers = F.regexp_extract_all(_drop_bom(F.col("content")), F.lit(P.HEADER_AT_LINE_START), 0)
    return exports.select(
        "export_id", "chat_id",
        F.size(F.filter(headers, lambda h: header_ts(h).isNull())).cast("long").alias("unparsed"),
        F.size(headers).cast("long").alias("total"),
    )


def validate_exports(exports: DataFrame) -> DataFrame:
    """Checks before parsing: size, headers, CRLF, byte-order mark, damage, status."""
    content = F.col("content")
    headers = F.size(F.regexp_extract_all(_drop_bom(content), F.lit(P.HEADER_AT_LINE_START), 0)).cast("long")
    chars = F.char_length(content).cast("long")
    damaged = content.contains("\ufffd")
    status = (
        F.when(chars == 0, "empty").when(headers == 0, "no_header").when(damaged, "damaged").otherwise("ok")
    )
    return exports.select(
        "export_id", "chat_id",
        chars.alias("chars"),
        headers.alias("headers"),
        content.contains("\r\n").alias("crlf"),
        content.startswith(BOM).alias("bom"),
        damaged.alias("damaged"),
        status.alias("status"),
    )


def parse_export_lines(lines: DataFrame, block_lines: int = 65536) -> tuple[DataFrame, DataFrame]:
    """Parse exports stored one line per row; returns (messages, audit).

    The file text is the lines in line_no order joined by LF. A line starting
    with a header opens a record. Record numbers are a running count of header
    lines, computed in two levels so no export has to sit in one task: header
    counts per block of `block_lines` lines, a running sum over the (few)
    blocks of each export, then a running count inside each block. Each record
    then gathers only its own lines, so the largest group is one message.
    """
    header_at_start = "^" + P.HEADER_CORE
    line = F.when(F.col("line_no") == 1, _drop_bom(F.col("line"))).otherwise(F.col("line"))
    rows = lines.select(
        "export_id", "chat_id", "line_no", line.alias("line"),
        (F.col("line_no") / block_lines).cast("long").alias("block"),
    ).withColumn("header", F.regexp_extract("line", header_at_start, 0))
    rows = rows.withColumn("is_header", (F.col("header") != "").cast("int"))

    blocks = rows.groupBy("export_id", "block").agg(
        F.sum("is_header").alias("headers"),
        F.max("line_no").alias("last_line"),
    )
    per_export = Window.partitionBy("export_id")
    blocks = blocks.select(
        "export_id", "block",
        (F.sum("headers").over(per_export.orderBy("block")) - F.col("headers")).alias("offset"),
        F.max("last_line").over(per_export).alias("file_last_line"),
    )
    in_block = Window.partitionBy("export_id", "block").orderBy("line_no")
    numbered = rows.join(blocks, ["export_id", "block"]).withColumn(
        "record", F.col("offset") + F.sum("is_header").over(in_block)
    )
    piece = F.concat(F.col("line"), F.when(F.col("line_no") < F.col("file_last_line"), F.lit("\n")).otherwise(F.lit("")))
    grouped = numbered.where(F.col("record") > 0).groupBy("export_id", "chat_id", "record").agg(
        F.array_sort(F.collect_list(F.struct(F.col("line_no"), piece.alias("piece")))).alias("parts")
    )
    # Repeated rows lie next to each other, so one look back finds them however long the message is.
    once = F.filter("parts", lambda p, i: (i == 0) | (p["line_no"] != F.get("parts", i - 1)["line_no"]))
    text = F.array_join(F.transform(once, lambda p: p["piece"]), "")
    recs = grouped.select("export_id", "chat_id", (F.col("record") - 1).alias("seq"), text.alias("text"))
    header = F.regexp_extract("text", header_at_start, 0)
    recs = recs.select("export_id", "chat_id", "seq", header.alias("header"),
                       F.substr(F.col("text"), F.length(header) + 1).alias("body"))
    sender, message = split_sender(clean_body(F.col("body")))
    messages = recs.select(
        "export_id", "chat_id", F.col("seq").cast("long").alias("seq"),
        raw_header(F.col("header")).alias("ts_raw"),
        header_ts(F.col("header")).alias("ts"),
        sender.alias("sender"), message.alias("message"),
    )
    exports = lines.select("export_id", "chat_id").distinct()
    audit = (
        rows.groupBy("export_id")
        .agg(
            F.count_if((F.col("is_header") == 1) & header_ts(F.col("header")).isNull()).alias("unparsed"),
            F.sum("is_header").cast("long").alias("total"),
        )
        .join(exports, "export_id")
        .select("export_id", "chat_id", "unparsed", "total")
    )
    return messages, audit
