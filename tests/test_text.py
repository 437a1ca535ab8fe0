"""Token, link and emoji extraction on edge cases."""

from pyspark.sql import functions as F

from chatlake.functions import text as X


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "message string").select(expr("message").alias("v")).first().v


def test_tokens(spark):
    assert one(spark, X.token_count, "a b c\u001fd") == 4
    assert one(spark, X.token_count, "") == 0
    assert one(spark, X.token_count, " \t\r\n ") == 0
    assert one(spark, X.lower_tokens, "Tea tea, TEA") == ["tea", "tea,", "tea"]


def test_links(spark):
    assert one(spark, X.links, "example.org example.org") == ["example.org", "example.org"]
    assert one(spark, X.links, "me@example.com notes.txt 3.14") == []
    assert one(spark, X.links, "(see https://EXAMPLE.com/a?b=1) <www.example.net>") == [
        "https://EXAMPLE.com/a?b=1)", "www.example.net"
    ]
    host = spark.createDataFrame([("HTTPS://Docs.Example.ORG:8080/x",)], "link string").select(X.link_host("link")).first()[0]
    assert host == "docs.example.org"


def test_emoji(spark):
    assert one(spark, X.distinct_emoji, "😂😂👍🏽👍") == ["😂", "👍🏽", "👍"]
    assert len(one(spark, X.emoji_list, "👨‍👩‍👧🇮🇳🇫🇷1️⃣❤️")) == 5
    assert one(spark, X.emoji_list, "123 # * ❤ © 🏽 ️") == []
    assert one(spark, X.emoji_list, "\U0001f602\ufe0f\U0001f602") == ["\U0001f602"] * 2
    loose = one(spark, lambda m: X.emoji_list(m, qualified=False), "\u2764 \u2764\ufe0f 1\u20e3 1 # \xa9 \U0001f3fd \U0001f602\ufe0f")
    assert loose == ["\u2764", "\u2764\ufe0f", "1\u20e3", "\xa9", "\U0001f3fd", "\U0001f602"]
    assert one(spark, X.emoji_list, "🏳️‍🌈🤦🏻‍♀️©️") == ["🏳️‍🌈", "🤦🏻‍♀️", "©️"]
    # Unlisted joins count as their parts, and unassigned pairs of flag letters as nothing.
    assert one(spark, X.emoji_list, "😂\u200d😂 🇽🇽 🇽🇫🇷") == ["😂", "😂", "🇫🇷"]


def test_half_even_percent(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3)], "a long, b long")
    assert [r[0] for r in df.select(X.half_even_percent(F.col("a"), F.col("b"))).collect()] == [3.12, 33.33, 66.67]
