import datetime


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df):
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def exports_df(spark, texts):
    """Upload rows `(export_id, chat_id, content)` from a list of texts."""
    return spark.createDataFrame(
        [(i + 1, 100 + i, t) for i, t in enumerate(texts)], "export_id long, chat_id long, content string"
    )
