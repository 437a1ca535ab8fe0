"""Parser edge cases in default and compatibility mode."""

from chatlake.operators import parse as PA
from tests.helpers import exports_df

# Made-up one-line exports; `compat` and `default` list [sender, message] per record.
CASES = [
    {"case": "crlf", "in": "1/2/23, 9:00 am - A: <Media omitted>\r\n", "compat": [[" - A", "<Media omitted>\r\n"]], "default": [["A", "<Media omitted>"]]},
    {"case": "no_final_newline", "in": "1/2/23, 9:00 am - A: <Media omitted>", "compat": [[" - A", "<Media omitted>"]], "default": [["A", "<Media omitted>"]]},
    {"case": "trailing_colon", "in": "1/2/23, 9:00 am - A: list:\n", "compat": [[" - A", ""]], "default": [["A", "list:"]]},
    {"case": "leading_colon", "in": "1/2/23, 9:00 am - A: : hi\n", "compat": [[" - A", ": hi\n"]], "default": [["A", ": hi"]]},
    {"case": "empty_body", "in": "1/2/23, 9:00 am - A: \n", "compat": [[" - A", "\n"]], "default": [["A", ""]]},
    {"case": "quoted_header", "in": "1/2/23, 9:00 am - A: meet 3/2, 5:00 pm ok\n", "compat": [[" - A", "meet "], ["group_notification", " ok\n"]], "default": [["A", "meet 3/2, 5:00 pm ok"]]},
    {"case": "notice_with_colon", "in": "1/2/23, 9:00 am - A renamed it to Trip: Goa\n", "compat": [[" - A renamed it to Trip", "Goa\n"]], "default": [["A renamed it to Trip", "Goa"]]},
    {"case": "no_space_before_am", "in": "1/2/23, 9:00AM - A: hi\n", "compat": [[" - A", "hi\n"]], "default": [["A", "hi"]]},
    {"case": "byte_order_mark", "in": "﻿1/2/23, 9:00 am - A: hi\n", "compat": [[" - A", "hi\n"]], "default": [["A", "hi"]]},
    {"case": "impossible_date", "in": "45/45/23, 9:00 am - A: hi\n", "compat": [[" - A", "hi\n"]], "default": [["A", "hi"]]},
    {"case": "four_digit_year", "in": "1/2/2023, 9:00 am - A: hi\n", "compat": [], "default": []},
    {"case": "clock_24h", "in": "1/2/23, 21:00 - A: hi\n", "compat": [], "default": []},
    {"case": "with_seconds", "in": "[1/2/23, 9:00:15 AM] A: hi\n", "compat": [], "default": []},
    {"case": "empty_file", "in": "", "compat": [], "default": []},
]


def test_parse_modes(spark):
    exports = exports_df(spark, [c["in"] for c in CASES])

    def by_export(df):
        got = {i + 1: [] for i in range(len(CASES))}
        for r in df.orderBy("export_id", "seq").collect():
            got[r.export_id].append([r.sender, r.message])
        return got

    default, compat = by_export(PA.parse_exports(exports)), by_export(PA.parse_exports_compat(exports))
    for i, case in enumerate(CASES):
        assert default[i + 1] == case["default"], case["case"]
        assert compat[i + 1] == case["compat"], case["case"]


def test_audit_keeps_files_without_records(spark):
    exports = exports_df(spark, [c["in"] for c in CASES])
    audit = {r.export_id: (r.unparsed, r.total) for r in PA.parse_audit(exports).collect()}
    assert len(audit) == len(CASES)
    by_case = {c["case"]: audit[i + 1] for i, c in enumerate(CASES)}
    assert by_case["impossible_date"] == (1, 1)
    assert by_case["empty_file"] == (0, 0) and by_case["with_seconds"] == (0, 0)
    assert by_case["crlf"] == (0, 1)


def test_times(spark):
    texts = [
        "1/2/23, 12:00 am - A: midnight\n",
        "1/2/23, 12:30 PM - A: noon\n",
        "30/2/23, 9:00 am - A: no such day\n",
        "1/2, 9:00 am - A: no year\n",
        "1/13/23, 9:00 am - A: month-first\n",
        "1/2/23, 13:00 pm - A: bad hour\n",
    ]
    got = [r.ts for r in PA.parse_exports(exports_df(spark, texts)).orderBy("export_id").collect()]
    assert [str(t) if t else None for t in got] == ["2023-02-01 00:00:00", "2023-02-01 12:30:00", None, None, None, None]


def test_validate(spark):
    texts = ["", "no header here\n", "1/2/23, 9:00 am - A: bad � byte\n", "﻿1/2/23, 9:00 am - A: hi\r\n"]
    rows = {r.export_id: r for r in PA.validate_exports(exports_df(spark, texts)).collect()}
    assert [rows[i].status for i in (1, 2, 3, 4)] == ["empty", "no_header", "damaged", "ok"]
    assert rows[4].bom and rows[4].crlf and rows[4].headers == 1 and rows[4].chars == len(texts[3])


def test_line_parser_equals_whole_text(spark):
    # Made-up export with a preamble, multi-line bodies, CRLF and a BOM.
    text = (
        "﻿Export header line\r\n1/2/23, 9:00 am - A: one\r\ntwo\r\n\r\n"
        "1/2/23, 9:01 am - B joined\r\n2/2/23, 10:00 pm - C: last: line\r\n"
    )
    lines = text.split("\n")
    rows = [(7, 70, i + 1, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "export_id long, chat_id long, line_no long, line string")
    by_lines, audit = PA.parse_export_lines(df, block_lines=2)
    whole = PA.parse_exports(spark.createDataFrame([(7, 70, text)], "export_id long, chat_id long, content string"))
    cols = ["seq", "ts_raw", "ts", "sender", "message"]
    assert sorted(by_lines.select(cols).collect()) == sorted(whole.select(cols).collect())
    assert [(r.unparsed, r.total) for r in audit.collect()] == [(0, 3)]
