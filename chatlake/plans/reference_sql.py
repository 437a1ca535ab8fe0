"""Reference SQL (DuckDB) for the deterministic queries in `queries.py`.

Each constant states, in plain SQL over the stored tables registered as views
under their own names, what the same-named query returns. The tests run both
and compare rows; the SQL shares only the regular expressions with the Spark
code (DuckDB's RE2 reads them the same way), not the plan.
"""

from __future__ import annotations

from chatlake.functions import patterns as P


def _lit(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


TOKEN = _lit(P.TOKEN)
LINK = _lit(P.LINK)
LINK_HOST = _lit(P.LINK_HOST)
EMOJI = _lit(P.emoji_alternatives())
ANY_EMOJI = _lit(P.emoji_alternatives(qualified=False))
TERM = _lit(P.TERM)
DIGITS_ONLY = _lit(P.DIGITS_ONLY)
TRIM = _lit(rf"^[{P.WHITE_SPACE}]+|[{P.WHITE_SPACE}]+$")
HEADER_LINE = _lit("(?m)^" + P.HEADER_CORE)
HEADER_ANY = _lit(P.HEADER_CORE)
HEADER_PARTS = _lit(P.HEADER_PARTS)
SENDER_SPLIT = _lit(P.SENDER_SPLIT)
LATER_COLON = _lit(P.LATER_COLON)
WEEKDAYS = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday']"

# Distinct stored messages: copies of a (export_id, seq) agree in every column.
_M = "(SELECT DISTINCT export_id, seq, chat_id, ts_raw, ts, sender, message FROM chat_messages)"
_PEOPLE = f"(SELECT * FROM {_M} WHERE sender <> 'group_notification')"
_WORD_MSGS = f"(SELECT * FROM {_PEOPLE} WHERE message <> '<Media omitted>')"


def _stop(list_name: str) -> str:
    return (
        f"(SELECT DISTINCT w AS word FROM (SELECT regexp_replace(word, {TRIM}, '', 'g') AS w "
        f"FROM stop_words WHERE list_name = '{list_name}') WHERE w <> '')"
    )


def _period(h: str) -> str:
    return f"CASE WHEN {h} = 23 THEN '23-00' ELSE CAST({h} AS VARCHAR) || '-' || CAST({h} + 1 AS VARCHAR) END"


def _pct(part: str, whole: str) -> str:
    rest, down = f"(({part}) * 10000) % ({whole})", f"(({part}) * 10000) // ({whole})"
    up = f"(2 * ({rest}) > ({whole}) OR (2 * ({rest}) = ({whole}) AND ({down}) % 2 = 1))"
    return f"(({down}) + CAST({up} AS BIGINT)) / 100.0::DOUBLE"


CALENDAR_FEATURES_SQL = f"""
SELECT export_id, seq, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num,
       monthname(ts) AS month, CAST(day(ts) AS INT) AS day, CAST(ts AS DATE) AS only_date,
       dayname(ts) AS day_name, CAST(isodow(ts) - 1 AS INT) AS day_num,
       CAST(hour(ts) AS INT) AS hour, CAST(minute(ts) AS INT) AS minute, {_period('hour(ts)')} AS period
FROM (SELECT DISTINCT export_id, seq, ts FROM chat_messages)
"""


def _stats(group: str, source: str) -> str:
    return f"""
SELECT {group}, count(*) AS messages,
       CAST(sum(len(regexp_extract_all(message, {TOKEN}))) AS BIGINT) AS words,
       CAST(count(*) FILTER (WHERE message = '<Media omitted>') AS BIGINT) AS media,
       CAST(sum(len(regexp_extract_all(message, {LINK}, 1))) AS BIGINT) AS links
FROM {source} GROUP BY {group}
"""


CHAT_STATS_SQL = _stats("export_id", _M)
CHAT_STATS_BY_SENDER_SQL = _stats("export_id, sender", _PEOPLE)

MEDIA_SHARE_BY_SENDER_SQL = f"""
SELECT export_id, sender, messages, media, {_pct('media', 'messages')} AS media_percent
FROM (SELECT export_id, sender, count(*) AS messages,
             CAST(count(*) FILTER (WHERE message = '<Media omitted>') AS BIGINT) AS media
      FROM {_PEOPLE} GROUP BY ALL)
"""

SENDER_WORD_STATS_SQL = f"""
SELECT export_id, sender, count(*) AS messages, CAST(sum(n) AS BIGINT) AS words,
       CAST(sum(n) AS DOUBLE) / count(*) AS avg_words, CAST(max(n) AS BIGINT) AS longest
FROM (SELECT *, len(regexp_extract_all(message, {TOKEN})) AS n FROM {_PEOPLE}) GROUP BY export_id, sender
"""

PARTICIPANTS_SQL = "SELECT DISTINCT export_id, sender FROM chat_messages WHERE sender <> 'group_notification'"

SENDER_SHARE_SQL = f"""
SELECT export_id, sender, messages, {_pct('messages', 'sum(messages) OVER (PARTITION BY export_id)')} AS percent
FROM (SELECT export_id, sender, count(*) AS messages FROM {_M} GROUP BY ALL)
"""

TOP_SENDERS_SQL = f"""
SELECT export_id, CAST(rank AS INT) AS rank, sender, messages FROM (
  SELECT export_id, sender, messages,
         row_number() OVER (PARTITION BY export_id ORDER BY messages DESC, sender) AS rank
  FROM (SELECT export_id, sender, count(*) AS messages FROM {_M} GROUP BY ALL)) WHERE rank <= 5
"""


def _monthly(group: str, source: str) -> str:
    return f"""
SELECT {group}, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num,
       monthname(min(ts)) AS month, count(*) AS messages, strftime(min(ts), '%B-%Y') AS label
FROM {source} WHERE ts IS NOT NULL GROUP BY {group}, year(ts), month(ts)
"""


MONTHLY_TIMELINE_SQL = _monthly("export_id", _M)
MONTHLY_TIMELINE_BY_SENDER_SQL = _monthly("export_id, sender", _PEOPLE)


def _daily(group: str, source: str) -> str:
    return f"""
SELECT {group}, CAST(ts AS DATE) AS only_date, count(*) AS messages
FROM {source} WHERE ts IS NOT NULL GROUP BY ALL
"""


DAILY_TIMELINE_SQL = _daily("export_id", _M)
DAILY_TIMELINE_BY_SENDER_SQL = _daily("export_id, sender", _PEOPLE)

MINUTE_TIMELINE_SQL = f"SELECT export_id, ts, count(*) AS messages FROM {_M} WHERE ts IS NOT NULL GROUP BY ALL"


def _weekday(group: str, source: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT {group} FROM {source}),
     c AS (SELECT {group}, isodow(ts) - 1 AS day_num, count(*) AS n FROM {source} WHERE ts IS NOT NULL GROUP BY ALL)
SELECT g.*, {WEEKDAYS}[d.day_num + 1] AS day_name, CAST(d.day_num AS INT) AS day_num, coalesce(c.n, 0) AS messages
FROM g CROSS JOIN (SELECT unnest(range(7)) AS day_num) d LEFT JOIN c USING ({group}, day_num)
"""


WEEKDAY_ACTIVITY_SQL = _weekday("export_id", _M)
WEEKDAY_ACTIVITY_BY_SENDER_SQL = (
    f"SELECT export_id, sender, day_num, day_name, messages FROM ({_weekday('export_id, sender', _PEOPLE)})"
)


def _month_activity(group: str, source: str) -> str:
    return f"""
SELECT {group}, CAST(month(ts) AS INT) AS month_num, monthname(min(ts)) AS month, count(*) AS messages
FROM {source} WHERE ts IS NOT NULL GROUP BY {group}, month(ts)
"""


MONTH_ACTIVITY_SQL = _month_activity("export_id", _M)
MONTH_ACTIVITY_BY_SENDER_SQL = _month_activity("export_id, sender", _PEOPLE)


def _heatmap(group: str, source: str) -> str:
    return f"""
WITH g AS (SELECT DISTINCT {group} FROM {source}),
     c AS (SELECT {group}, (isodow(ts) - 1) * 24 + hour(ts) AS cell, count(*) AS n
           FROM {source} WHERE ts IS NOT NULL GROUP BY ALL)
SELECT g.*, CAST(k.cell // 24 AS INT) AS day_num, CAST(k.cell % 24 AS INT) AS hour,
       {WEEKDAYS}[k.cell // 24 + 1] AS day_name, {_period('k.cell % 24')} AS period,
       coalesce(c.n, 0) AS messages
FROM g CROSS JOIN (SELECT unnest(range(168)) AS cell) k LEFT JOIN c USING ({group}, cell)
"""


ACTIVITY_HEATMAP_SQL = _heatmap("export_id", _M)
ACTIVITY_HEATMAP_BY_SENDER_SQL = _heatmap("export_id, sender", _PEOPLE)

TOKENIZE_SQL = f"""
SELECT export_id, seq, CAST(unnest(range(len(t))) AS INT) AS pos, unnest(t) AS token
FROM (SELECT export_id, seq, regexp_extract_all(lower(message), {TOKEN}) AS t FROM {_M})
"""

EXTRACT_LINKS_SQL = f"""
SELECT export_id, seq, CAST(unnest(range(len(l))) AS INT) AS pos, unnest(l) AS link
FROM (SELECT export_id, seq, regexp_extract_all(message, {LINK}, 1) AS l FROM {_M})
"""

EXTRACT_EMOJI_SQL = f"""
SELECT DISTINCT export_id, seq, unnest(regexp_extract_all(message, {EMOJI})) AS emoji FROM {_M}
"""

LINK_DOMAINS_SQL = f"""
SELECT export_id, lower(regexp_extract(link, {LINK_HOST}, 1)) AS host, count(*) AS links,
       count(DISTINCT seq) AS messages
FROM ({EXTRACT_LINKS_SQL}) GROUP BY ALL
"""


def _emoji_counts(group: str, source: str, emoji: str = EMOJI) -> str:
    return f"""
SELECT {group}, emoji, count(*) AS messages FROM (
  SELECT DISTINCT {group}, seq, unnest(regexp_extract_all(message, {emoji})) AS emoji FROM {source})
GROUP BY ALL
"""


EMOJI_COUNTS_SQL = _emoji_counts("export_id", _M, ANY_EMOJI)
QUALIFIED_EMOJI_COUNTS_SQL = _emoji_counts("export_id", _M)
EMOJI_COUNTS_BY_SENDER_SQL = _emoji_counts("export_id, sender", _PEOPLE)


def _top_emoji(group: str, counts: str) -> str:
    return f"""
SELECT {group}, CAST(rank AS INT) AS rank, emoji, count,
       {_pct('count', f'sum(count) OVER (PARTITION BY {group})')} AS percent
FROM (SELECT {group}, emoji, messages AS count,
             row_number() OVER (PARTITION BY {group} ORDER BY messages DESC, emoji) AS rank
      FROM ({counts})) WHERE rank <= 10
"""


TOP_EMOJI_SHARE_SQL = _top_emoji("export_id", QUALIFIED_EMOJI_COUNTS_SQL)
TOP_EMOJI_SHARE_BY_SENDER_SQL = _top_emoji("export_id, sender", EMOJI_COUNTS_BY_SENDER_SQL)

READ_STOP_WORDS_SQL = f"""
SELECT DISTINCT list_name, w AS word FROM (
  SELECT list_name, regexp_replace(word, {TRIM}, '', 'g') AS w FROM stop_words) WHERE w <> ''
"""

STRIP_STOP_WORDS_SQL = f"""
SELECT export_id, seq,
       array_to_string(list_filter(regexp_extract_all(lower(message), {TOKEN}),
                                   lambda x: NOT list_contains(s.words, x)), ' ') AS cleaned
FROM {_WORD_MSGS} m, (SELECT coalesce(list(word), []) AS words FROM {_stop('chat')}) s
"""


def _words(group: str, source: str, drop: str) -> str:
    """Lower-cased tokens with seq and pos, minus the words `drop` rejects."""
    return f"""
SELECT * FROM (
  SELECT {group}, seq, unnest(range(len(t))) AS pos, unnest(t) AS word
  FROM (SELECT *, regexp_extract_all(lower(message), {TOKEN}) AS t FROM {source})) AS w
WHERE {drop}
"""


def _top_words(group: str, words: str, k: int) -> str:
    return f"""
SELECT {group}, CAST(rank AS INT) AS rank, word, count FROM (
  SELECT {group}, word, count,
         row_number() OVER (PARTITION BY {group} ORDER BY count DESC, first_seen) AS rank
  FROM (SELECT {group}, word, count(*) AS count, min(seq * 4294967296 + pos) AS first_seen
        FROM ({words}) GROUP BY ALL)) WHERE rank <= {k}
"""


_NOT_STOP = f"word NOT IN (SELECT word FROM {_stop('chat')})"
_NOT_INSIDE_ENTRY = "NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.list_name = 'chat' AND contains(s.word, w.word))"

TOP_WORDS_SQL = _top_words("export_id", _words("export_id", _WORD_MSGS, _NOT_STOP), 20)
TOP_WORDS_BY_SENDER_SQL = _top_words("export_id, sender", _words("export_id, sender", _WORD_MSGS, _NOT_STOP), 20)
TOP_WORDS_COMPAT_SQL = _top_words("export_id", _words("export_id", _WORD_MSGS, _NOT_INSIDE_ENTRY), 20)
MONTHLY_TOP_WORDS_SQL = _top_words(
    "export_id, year, month_num",
    _words(
        "export_id, year, month_num",
        f"(SELECT *, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num "
        f"FROM {_WORD_MSGS} WHERE ts IS NOT NULL)",
        _NOT_STOP,
    ),
    10,
)

# ---- chat history ----------------------------------------------------------

_NUMBERED = f"""(SELECT *, row_number() OVER (PARTITION BY export_id, ts_raw, sender, message ORDER BY seq) AS occurrence
  FROM (SELECT DISTINCT export_id, seq, chat_id, ts_raw, ts, sender, message, loaded_at FROM chat_messages))"""
_HISTORY = f"""(SELECT chat_id, ts_raw, sender, message, occurrence, max(ts) AS ts
  FROM {_NUMBERED} GROUP BY chat_id, ts_raw, sender, message, occurrence)"""

CHAT_HISTORY_SQL = f"""
SELECT chat_id, ts_raw, sender, message, occurrence, max(ts) AS ts, min(loaded_at) AS first_loaded_at,
       count(DISTINCT export_id) AS export_count
FROM {_NUMBERED} GROUP BY chat_id, ts_raw, sender, message, occurrence
"""

CHAT_HISTORY_STATS_SQL = f"""
SELECT h.*, e.exports FROM (
  SELECT chat_id, count(*) AS messages, CAST(sum(len(regexp_extract_all(message, {TOKEN}))) AS BIGINT) AS words,
         CAST(count(*) FILTER (WHERE message = '<Media omitted>') AS BIGINT) AS media,
         count(DISTINCT sender) FILTER (WHERE sender <> 'group_notification') AS senders,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM {_HISTORY} GROUP BY chat_id) h
JOIN (SELECT chat_id, count(DISTINCT export_id) AS exports FROM chat_messages GROUP BY chat_id) e USING (chat_id)
"""

CHAT_HISTORY_MONTHLY_TIMELINE_SQL = f"""
SELECT chat_id, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num, monthname(min(ts)) AS month,
       count(*) AS messages, count(DISTINCT sender) FILTER (WHERE sender <> 'group_notification') AS senders
FROM {_HISTORY} WHERE ts IS NOT NULL GROUP BY chat_id, year(ts), month(ts)
"""

CHAT_LEADERBOARD_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY messages DESC, chat_id) AS INT) AS rank, chat_id, messages
FROM (SELECT chat_id, count(*) AS messages FROM {_HISTORY} GROUP BY chat_id)
ORDER BY rank LIMIT 100
"""

GLOBAL_TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INT) AS rank, word, count FROM (
  SELECT word, count(*) AS count FROM (
    SELECT unnest(regexp_extract_all(lower(message), {TOKEN})) AS word
    FROM {_HISTORY} WHERE sender <> 'group_notification' AND message <> '<Media omitted>')
  WHERE {_NOT_STOP} GROUP BY word)
ORDER BY rank LIMIT 100
"""

CONVERSATION_STARTERS_SQL = """
WITH m AS (SELECT DISTINCT export_id, seq, ts, sender FROM chat_messages WHERE ts IS NOT NULL AND sender <> 'group_notification'),
g AS (SELECT *, epoch(ts - lag(ts) OVER w) AS gap, lag(sender) OVER w AS last_sender FROM m WINDOW w AS (PARTITION BY export_id ORDER BY ts, seq)),
r AS (SELECT *, gap IS NULL OR gap > 21600 AS starts, gap <= 21600 AND sender <> last_sender AS replies FROM g)
SELECT export_id, sender, count(*) AS messages, count(*) FILTER (starts) AS started, count(*) FILTER (replies) AS replies,
       median(gap / 60) FILTER (replies) AS median_reply_minutes
FROM r GROUP BY export_id, sender
"""

GLOBAL_EMOJI_COUNTS_SQL = f"""
SELECT emoji, count(*) AS messages, count(DISTINCT chat_id) AS chats FROM (
  SELECT DISTINCT chat_id, ts_raw, sender, message, occurrence, unnest(regexp_extract_all(message, {EMOJI})) AS emoji
  FROM {_HISTORY}) GROUP BY emoji
"""

GLOBAL_MONTHLY_VOLUME_SQL = f"""
SELECT CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num, count(*) AS messages,
       count(DISTINCT chat_id) AS chats,
       count(DISTINCT (chat_id, sender)) FILTER (WHERE sender <> 'group_notification') AS senders
FROM {_HISTORY} WHERE ts IS NOT NULL GROUP BY year(ts), month(ts)
"""

DAILY_ACTIVE_SENDERS_SQL = f"""
SELECT chat_id, CAST(ts AS DATE) AS only_date, count(*) AS messages,
       count(DISTINCT sender) FILTER (WHERE sender <> 'group_notification') AS senders
FROM {_HISTORY} WHERE ts IS NOT NULL GROUP BY ALL
"""

SENDER_FIRST_LAST_SEEN_SQL = f"""
SELECT chat_id, sender, count(*) AS messages, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT CAST(ts AS DATE)) AS active_days
FROM {_HISTORY} WHERE sender <> 'group_notification' GROUP BY ALL
"""

# ---- parsing uploaded exports ----------------------------------------------


def _header_ts(h: str, month_first: bool = False) -> str:
    """Time of header `h`, or NULL (year 2000+yy, 12-hour clock)."""

    def part(i):
        return f"try_cast(nullif(regexp_extract({h}, {HEADER_PARTS}, {i}), '') AS INT)"

    d, m, y, hh, mi = (part(i) for i in ((2, 1, 3, 4, 5) if month_first else range(1, 6)))
    pm = f"lower(regexp_extract({h}, {HEADER_PARTS}, 6)) = 'p'"
    return f"""(CASE WHEN {y} IS NOT NULL AND {hh} BETWEEN 1 AND 12 AND {mi} <= 59
      THEN CAST(try_cast(printf('%04d-%02d-%02d', 2000 + {y}, {m}, {d}) AS DATE) AS TIMESTAMP)
           + to_hours({hh} % 12 + CASE WHEN {pm} THEN 12 ELSE 0 END) + to_minutes({mi}) END)"""


def _records(source: str, content: str, header: str, keep: str) -> str:
    return f"""
(SELECT {keep}, CAST(i AS BIGINT) AS seq, hs[i + 1] AS header, parts[i + 2] AS body FROM (
  SELECT {keep}, hs, parts, unnest(range(len(hs))) AS i FROM (
    SELECT {keep}, regexp_extract_all({content}, {header}) AS hs, string_split_regex({content}, {header}) AS parts
    FROM {source})))
"""


def _default_parse(source: str, keep: str) -> str:
    recs = _records(source, "regexp_replace(content, '^\\x{FEFF}', '')", HEADER_LINE, keep)
    return f"""
(SELECT {keep}, seq, replace(header, chr(8239), ' ') AS ts_raw, {_header_ts('header')} AS ts,
        CASE WHEN regexp_matches(rest, {SENDER_SPLIT}) THEN regexp_extract(rest, {SENDER_SPLIT}, 1)
             ELSE 'group_notification' END AS sender,
        CASE WHEN regexp_matches(rest, {SENDER_SPLIT}) THEN regexp_extract(rest, {SENDER_SPLIT}, 2)
             ELSE rest END AS message
 FROM (SELECT *, regexp_replace(regexp_replace(body, '^ - ', ''), '\\r?\\n\\z', '') AS rest FROM {recs}))
"""


INGEST_EXPORTS_SQL = f"""
SELECT export_id, chat_id, seq, ts_raw, ts, sender, message
FROM {_default_parse('chat_exports', 'export_id, chat_id')}
"""

INGEST_EXPORT_LINES_SQL = f"""
SELECT export_id, chat_id, seq, ts_raw, ts, sender, message
FROM {_default_parse("(SELECT export_id, chat_id, string_agg(line, chr(10) ORDER BY line_no) AS content FROM (SELECT DISTINCT * FROM export_lines) GROUP BY export_id, chat_id)", 'export_id, chat_id')}
"""

PARSE_AUDIT_SQL = f"""
SELECT export_id, chat_id,
       CAST(len(list_filter(hs, lambda h: {_header_ts('h')} IS NULL)) AS BIGINT) AS unparsed,
       CAST(len(hs) AS BIGINT) AS total
FROM (SELECT export_id, chat_id, regexp_extract_all(regexp_replace(content, '^\\x{{FEFF}}', ''), {HEADER_LINE}) AS hs
      FROM chat_exports)
"""

VALIDATE_EXPORTS_SQL = f"""
SELECT export_id, chat_id, chars, headers, crlf, bom, damaged,
       CASE WHEN chars = 0 THEN 'empty' WHEN headers = 0 THEN 'no_header' WHEN damaged THEN 'damaged' ELSE 'ok' END AS status
FROM (SELECT export_id, chat_id, CAST(length(content) AS BIGINT) AS chars,
             CAST(len(regexp_extract_all(regexp_replace(content, '^\\x{{FEFF}}', ''), {HEADER_LINE})) AS BIGINT) AS headers,
             contains(content, chr(13) || chr(10)) AS crlf, starts_with(content, chr(65279)) AS bom,
             contains(content, chr(65533)) AS damaged
      FROM chat_exports)
"""

_COMPAT = f"""
(SELECT export_id, seq, replace(header, chr(8239), ' ') AS ts_raw, {_header_ts('header')} AS ts,
        CASE WHEN regexp_matches(body, {LATER_COLON}) THEN regexp_extract(body, {SENDER_SPLIT}, 1)
             ELSE 'group_notification' END AS sender,
        CASE WHEN NOT regexp_matches(body, {LATER_COLON}) THEN body
             WHEN regexp_matches(regexp_extract(body, {SENDER_SPLIT}, 2), {LATER_COLON}) THEN ''
             ELSE regexp_extract(body, {SENDER_SPLIT}, 2) END AS message
 FROM {_records('chat_exports', 'content', HEADER_ANY, 'export_id')})
"""

PARSE_CHAT_COMPAT_SQL = f"SELECT export_id, seq, ts_raw, ts, sender, message FROM {_COMPAT}"

CHAT_STATS_COMPAT_SQL = f"""
SELECT export_id, count(*) AS messages,
       CAST(sum(len(regexp_extract_all(message, {TOKEN}))) AS BIGINT) AS words,
       CAST(count(*) FILTER (WHERE message = '<Media omitted>' || chr(10)) AS BIGINT) AS media,
       CAST(sum(len(regexp_extract_all(message, {LINK}, 1))) AS BIGINT) AS links
FROM {_COMPAT} GROUP BY export_id
"""

_UPLOAD_KEYS = f"""(SELECT *, row_number() OVER (PARTITION BY export_id, ts_raw, sender, message ORDER BY seq) AS occurrence
  FROM {_default_parse('chat_exports', 'export_id, chat_id')})"""

UPLOAD_DELTA_SQL = f"""
SELECT e.export_id, e.chat_id, coalesce(parsed, 0) AS parsed, coalesce(known, 0) AS known,
       coalesce(parsed, 0) - coalesce(known, 0) AS new_messages
FROM chat_exports e LEFT JOIN (
  SELECT u.export_id, count(*) AS parsed, count(h.chat_id) AS known
  FROM {_UPLOAD_KEYS} u LEFT JOIN {_HISTORY} h USING (chat_id, ts_raw, sender, message, occurrence)
  GROUP BY u.export_id) d USING (export_id)
"""

MERGE_EXPORTS_INTO_HISTORY_SQL = f"""
SELECT chat_id, ts_raw, sender, message, occurrence, {_header_ts('ts_raw')} AS ts, bool_or(in_history) AS in_history FROM (
  SELECT chat_id, ts_raw, sender, message, occurrence, ts, true AS in_history FROM {_HISTORY}
  UNION ALL
  SELECT chat_id, ts_raw, sender, message, occurrence, ts, false FROM {_UPLOAD_KEYS})
GROUP BY chat_id, ts_raw, sender, message, occurrence
"""

REFRESH_CHAT_MONTHS_SQL = f"""
SELECT chat_id, CAST(year(ts) AS INT) AS year, CAST(month(ts) AS INT) AS month_num, count(*) AS messages,
       count(*) FILTER (NOT in_history) AS new_messages, count(DISTINCT sender) FILTER (sender <> 'group_notification') AS senders,
       CAST(sum(len(regexp_extract_all(message, {TOKEN}))) AS BIGINT) AS words,
       count(*) FILTER (message = '<Media omitted>') AS media,
       CAST(sum(len(regexp_extract_all(message, {LINK}, 1))) AS BIGINT) AS links
FROM ({MERGE_EXPORTS_INTO_HISTORY_SQL}) WHERE ts IS NOT NULL GROUP BY chat_id, year(ts), month(ts)
"""

REPAIR_MONTH_FIRST_DATES_SQL = f"""
WITH m AS (SELECT *, {_header_ts('ts_raw')} AS d, {_header_ts('ts_raw', month_first=True)} AS m
           FROM (SELECT DISTINCT export_id, seq, chat_id, ts_raw, ts, sender, message, loaded_at FROM chat_messages)),
     e AS (SELECT export_id, bool_or(d IS NULL AND m IS NOT NULL) AND NOT bool_or(m IS NULL AND d IS NOT NULL) AS month_first FROM m GROUP BY export_id)
SELECT export_id, seq, chat_id, ts_raw, CASE WHEN month_first THEN m ELSE ts END AS ts, sender, message, loaded_at, month_first
FROM m JOIN e USING (export_id)
"""

_PLACED = """SELECT chat_id, ts_raw, sender, message, occurrence, row_number() OVER (PARTITION BY export_id, ts_raw ORDER BY seq) AS place FROM """

MERGED_EXPORT_FILES_SQL = f"""
WITH m AS (SELECT chat_id, ts_raw, sender, message, occurrence, max(place) AS place, {_header_ts('ts_raw')} AS ts
           FROM ({_PLACED} {_NUMBERED} UNION ALL {_PLACED} {_UPLOAD_KEYS}) GROUP BY chat_id, ts_raw, sender, message, occurrence),
     n AS (SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY ts NULLS LAST, ts_raw, place, sender, message, occurrence) AS nr,
                  string_split(ts_raw || ' - ' || CASE WHEN sender = 'group_notification' THEN '' ELSE sender || ': ' END || message, chr(10)) AS lines FROM m),
     l AS (SELECT chat_id, nr, unnest(range(len(lines))) AS i, unnest(lines) AS line FROM n)
SELECT chat_id, row_number() OVER (PARTITION BY chat_id ORDER BY nr, i) AS line_no, line FROM l
"""

GROUP_MEMBERS_SQL = f"""
WITH h AS (SELECT chat_id, sender, message, ts, regexp_extract(message, '(?s)^.*? (added|removed) (.*)$', ['act', 'who']) AS n,
                  sender = 'group_notification' AS notice FROM {_HISTORY}),
     r AS (SELECT chat_id, ts, notice, CASE WHEN NOT notice THEN 'wrote' WHEN n.act <> '' THEN n.act WHEN suffix(message, ' left') THEN 'left' END AS act,
                  CASE WHEN NOT notice THEN sender WHEN n.act <> '' THEN n.who WHEN suffix(message, ' left') THEN left(message, length(message) - 5) END AS member FROM h),
     g AS (SELECT chat_id, member, count(*) FILTER (act = 'wrote') AS messages, max(ts) FILTER (act IN ('wrote', 'added')) AS last_in_ts,
                  max(ts) FILTER (act IN ('left', 'removed')) AS last_out_ts FROM r WHERE act IS NOT NULL AND (member <> '' OR NOT notice) GROUP BY chat_id, member)
SELECT *, CASE WHEN last_in_ts IS NULL AND last_out_ts IS NULL THEN NULL WHEN last_out_ts IS NULL THEN true
               ELSE coalesce(last_in_ts >= last_out_ts, false) END AS in_chat FROM g
"""

MEMBER_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT chat_id, sender, CAST(year(ts) * 12 + month(ts) - 1 AS INT) AS month FROM {_HISTORY} WHERE ts IS NOT NULL AND sender <> 'group_notification'),
     f AS (SELECT *, min(month) OVER (PARTITION BY chat_id, sender) AS first FROM m),
     c AS (SELECT first, month - first AS months_since, count(*) AS active FROM f GROUP BY ALL),
     s AS (SELECT first, active AS cohort_size FROM c WHERE months_since = 0)
SELECT CAST(first // 12 AS INT) AS year, CAST(first % 12 + 1 AS INT) AS month_num, months_since, cohort_size, active, active / cohort_size AS retention
FROM c JOIN s USING (first)
"""

# ---- word cloud -------------------------------------------------------------


def _cloud_terms(group: str) -> str:
    terms = f"""
SELECT {group}, CASE WHEN suffix(term, '''s') THEN left(term, length(term) - 2) ELSE term END AS term
FROM (SELECT {group}, unnest(regexp_extract_all(word, {TERM})) AS term FROM ({_words(group, _WORD_MSGS, _NOT_STOP)}))
"""
    return f"""
WITH t AS (SELECT * FROM ({terms}) WHERE term <> '' AND NOT regexp_matches(term, {DIGITS_ONLY})
                                      AND term NOT IN (SELECT word FROM {_stop('cloud')})),
     c AS (SELECT {group}, term, count(*) AS n FROM t GROUP BY ALL),
     f AS (SELECT c.*, CASE WHEN suffix(term, 's') AND NOT suffix(term, 'ss') AND length(term) > 1
                                 AND EXISTS (SELECT 1 FROM c c2 WHERE {' AND '.join(f'c2.{g.strip()} = c.{g.strip()}' for g in group.split(','))}
                                             AND c2.term = left(c.term, length(c.term) - 1))
                            THEN left(term, length(term) - 1) ELSE term END AS std FROM c)
SELECT {group}, std AS term, CAST(sum(n) AS BIGINT) AS count FROM f GROUP BY {group}, std
"""


CLOUD_TERMS_SQL = _cloud_terms("export_id")
CLOUD_TERMS_BY_SENDER_SQL = _cloud_terms("export_id, sender")


# ---- streams: the result after every row has arrived ------------------------

STREAM_DAILY_ACTIVE_SENDERS_LATE_SQL = """
WITH loads AS (SELECT loaded_at, max(ts) AS load_max FROM chat_messages GROUP BY loaded_at),
     marks AS (SELECT loaded_at,
                      max(load_max) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                        - INTERVAL 30 DAY AS watermark
               FROM loads),
     kept AS (SELECT DISTINCT m.chat_id, CAST(m.ts AS DATE) AS only_date, m.export_id, m.seq, m.sender
              FROM chat_messages m JOIN marks USING (loaded_at)
              WHERE m.ts IS NOT NULL AND (marks.watermark IS NULL OR m.ts >= marks.watermark))
SELECT chat_id, only_date, count(DISTINCT (export_id, seq)) AS messages,
       count(DISTINCT sender) FILTER (WHERE sender <> 'group_notification') AS senders
FROM kept GROUP BY chat_id, only_date
"""

# Query name -> reference SQL, for the tests.
BY_QUERY = {
    "calendar_features": CALENDAR_FEATURES_SQL,
    "tokenize": TOKENIZE_SQL,
    "read_stop_words": READ_STOP_WORDS_SQL,
    "strip_stop_words": STRIP_STOP_WORDS_SQL,
    "top_words": TOP_WORDS_SQL,
    "top_words_by_sender": TOP_WORDS_BY_SENDER_SQL,
    "top_words_compat": TOP_WORDS_COMPAT_SQL,
    "monthly_top_words": MONTHLY_TOP_WORDS_SQL,
    "chat_history": CHAT_HISTORY_SQL,
    "chat_history_stats": CHAT_HISTORY_STATS_SQL,
    "chat_history_monthly_timeline": CHAT_HISTORY_MONTHLY_TIMELINE_SQL,
    "chat_leaderboard": CHAT_LEADERBOARD_SQL,
    "global_top_words": GLOBAL_TOP_WORDS_SQL,
    "conversation_starters": CONVERSATION_STARTERS_SQL,
    "global_emoji_counts": GLOBAL_EMOJI_COUNTS_SQL,
    "global_monthly_volume": GLOBAL_MONTHLY_VOLUME_SQL,
    "daily_active_senders": DAILY_ACTIVE_SENDERS_SQL,
    "sender_first_last_seen": SENDER_FIRST_LAST_SEEN_SQL,
    "ingest_exports": INGEST_EXPORTS_SQL,
    "ingest_export_lines": INGEST_EXPORT_LINES_SQL,
    "parse_audit": PARSE_AUDIT_SQL,
    "validate_exports": VALIDATE_EXPORTS_SQL,
    "parse_chat_compat": PARSE_CHAT_COMPAT_SQL,
    "upload_delta": UPLOAD_DELTA_SQL,
    "merge_exports_into_history": MERGE_EXPORTS_INTO_HISTORY_SQL,
    "refresh_chat_months": REFRESH_CHAT_MONTHS_SQL,
    "repair_month_first_dates": REPAIR_MONTH_FIRST_DATES_SQL,
    "merged_export_files": MERGED_EXPORT_FILES_SQL,
    "group_members": GROUP_MEMBERS_SQL,
    "member_retention": MEMBER_RETENTION_SQL,
    "stream_chat_stats": CHAT_STATS_SQL,
    "stream_monthly_timeline": MONTHLY_TIMELINE_SQL,
    "stream_emoji_counts": QUALIFIED_EMOJI_COUNTS_SQL,
    "stream_top_senders": TOP_SENDERS_SQL,
    "stream_daily_active_senders_late": STREAM_DAILY_ACTIVE_SENDERS_LATE_SQL,
    "stream_ingest_exports": INGEST_EXPORTS_SQL,
    "stream_merge_history": MERGE_EXPORTS_INTO_HISTORY_SQL,
}
