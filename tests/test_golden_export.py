"""A hand-worked export: parsing in both modes and the whole-chat analyses."""

import pytest
from pyspark.sql import functions as F
from chatlake.operators import parse as PA
from chatlake.operators import words as W
from chatlake.operators.common import without_media, without_notifications
from tests.helpers import exports_df

# A made-up chat export for the test.
GOLDEN = (
    "Preamble without a header\n"
    '31/12/22, 11:58 pm - Asha created group "Trip"\n'
    "31/12/22, 11:59 pm - Asha: Pizza party 🎉🎉\n"
    "31/12/22, 11:59 pm - Ben: pizza is art 👍🏽 🎉\n"
    "1/1/23, 12:00 am - Ben: <Media omitted>\n"
    "1/1/23, 12:05 PM - Asha: menu https://example.com/a and example.org\n"
    "pizza again\n"
    "2/1/23, 9:15 am - Chen: note: bring tea\n"
    "2/1/23, 9:16 am - Asha: the king loves tea 🇮🇳\n"
    "13/2/23, 10:30 am - Ben: tea tea 👍\n"
)
STOP = ["again", "and", "apart", "asking", "is", "the"]


@pytest.fixture(scope="module")
def parsed(spark):
    return PA.parse_exports(exports_df(spark, [GOLDEN])).cache()


@pytest.fixture(scope="module")
def stop(spark):
    return spark.createDataFrame([(w, "chat") for w in STOP], "word string, list_name string")


def test_default_parse(parsed):
    rows = [(r.seq, r.sender, r.message) for r in parsed.orderBy("seq").collect()]
    assert rows == [
        (0, "group_notification", 'Asha created group "Trip"'),
        (1, "Asha", "Pizza party 🎉🎉"),
        (2, "Ben", "pizza is art 👍🏽 🎉"),
        (3, "Ben", "<Media omitted>"),
        (4, "Asha", "menu https://example.com/a and example.org\npizza again"),
        (5, "Chen", "note: bring tea"),
        (6, "Asha", "the king loves tea 🇮🇳"),
        (7, "Ben", "tea tea 👍"),
    ]
    ts = [str(r.ts) for r in parsed.orderBy("seq").collect()]
    assert ts[0] == "2022-12-31 23:58:00" and ts[4] == "2023-01-01 12:05:00" and ts[6] == "2023-01-02 09:16:00"
    assert parsed.where(F.col("seq") == 6).first().ts_raw == "2/1/23, 9:16 am"


def test_compat_parse(spark):
    rows = PA.parse_exports_compat(exports_df(spark, [GOLDEN])).orderBy("seq").collect()
    assert [(r.sender, r.message) for r in rows][:2] == [
        ("group_notification", ' - Asha created group "Trip"\n'),
        (" - Asha", "Pizza party 🎉🎉\n"),
    ]
    assert rows[5].message == ""
    assert rows[4].message == "menu https://example.com/a and example.org\npizza again\n"


def test_top_words_default(parsed, stop):
    msgs = without_media(without_notifications(parsed))
    top = W.top_words(W.message_words(msgs, stop, ["export_id", "seq"]), ["export_id"]).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in top[:3]] == [("tea", 4), ("pizza", 3), ("party", 1)]
    assert len(top) == 16 and sum(r["count"] == 1 for r in top) == 14


def test_top_words_compat(spark, stop):
    compat = PA.parse_exports_compat(exports_df(spark, [GOLDEN]))
    msgs = without_media(without_notifications(compat), marker="<Media omitted>\n")
    subs = W.stop_substrings(stop, "chat")
    top = W.top_words(W.message_words(msgs, subs, ["export_id", "seq"]), ["export_id"]).orderBy("rank").collect()
    assert [(r.word, r["count"]) for r in top[:2]] == [("pizza", 3), ("tea", 3)]
    assert sum(r["count"] == 1 for r in top) == 10
    assert not {"art", "king"} & {r.word for r in top}
