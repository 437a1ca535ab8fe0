"""Text extraction as JVM-side column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chatlake.functions import patterns as P
from chatlake.functions.emoji import emoji_pattern

MEDIA_MARKER = "<Media omitted>"
NOTIFICATION = "group_notification"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(message) -> Column:
    """Array of the message's tokens, in order (no empty tokens).

    Splitting at separator runs is several times cheaper than extracting
    token matches; the empty pieces a leading or trailing separator leaves
    are removed.
    """
    return F.array_remove(F.split(_col(message), P.TOKEN_SEPARATOR, -1), "")


def lower_tokens(message) -> Column:
    """Array of the message's tokens lower-cased by Unicode default rules."""
    return tokens(F.lower(_col(message)))


def token_count(message) -> Column:
    """Number of tokens in the message."""
    return F.size(tokens(message)).cast("long")


def links(message) -> Column:
    """Array of link occurrences, leftmost first without overlap."""
    return F.regexp_extract_all(_col(message), F.lit(P.LINK), 1)


def link_count(message) -> Column:
    return F.size(links(message)).cast("long")


def link_host(link) -> Column:
    """Lower-cased host of a link: scheme dropped, cut before / ? # ) :."""
    return F.lower(F.regexp_extract(_col(link), P.LINK_HOST, 1))


def emoji_list(message, qualified: bool = True) -> Column:
    """Array of emoji occurrences (by default fully-qualified sequences), in order."""
    return F.regexp_extract_all(_col(message), F.lit(emoji_pattern(qualified)), 0)


def distinct_emoji(message, qualified: bool = True) -> Column:
    """Distinct emoji of a message, in order of first appearance."""
    return F.array_distinct(emoji_list(message, qualified))


def has_emoji(message) -> Column:
    """Whether the message has any emoji, also one without its U+FE0F."""
    return _col(message).rlike(emoji_pattern(qualified=False))


def is_media(message, marker: str = MEDIA_MARKER) -> Column:
    return _col(message) == F.lit(marker)


def is_notification(sender) -> Column:
    return _col(sender) == F.lit(NOTIFICATION)


def half_even_percent(part, whole) -> Column:
    """part / whole * 100 for whole numbers, rounded half to even to two decimals.

    Quotient and remainder decide exactly; a double would miss ties such as 23 of 160.
    """
    scaled, whole = _col(part).cast("long") * 10_000, _col(whole).cast("long")
    rest = scaled % whole
    down = ((scaled - rest) / whole).cast("long")
    up = (2 * rest > whole) | ((2 * rest == whole) & (down % 2 == 1))
    return (down + up.cast("long")) / 100
