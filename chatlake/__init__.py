"""chatlake: Spark analytics for exported chat logs.

Parses plain-text chat exports into a typed message table and computes, per
export, per chat, per sender or store-wide: headline counts, timelines,
activity grids, sender rankings, word, link and emoji frequencies, word-cloud
terms, de-duplicated chat histories and streaming versions of the same.
Every operator is a lazy DataFrame -> DataFrame function built from Spark's
built-in functions.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
