"""Rendering messages as export text and parsing it back returns the messages."""

import datetime
import re

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from chatlake.operators import parse as PA
from tests.helpers import exports_df

# Made-up senders and words for generated chats, including odd ones: emoji,
# accents, phone-like names, trailing spaces and a notice-like name.
SENDERS = ["Asha", "Ben ", "Zoë", "+00 12345 67890", "Chen 🌻", "X renamed it to Trip"]
WORDS = ["tea", "pizza", "🎉", "note:", "example.com", "a:b", "ok!", "Ünïcode", "<Media omitted>", "12:30"]

line = st.lists(st.sampled_from(WORDS), min_size=1, max_size=6).map(" ".join)
body = st.lists(line, min_size=1, max_size=3).map("\n".join)
message = st.tuples(st.sampled_from(SENDERS + [None]), body, st.integers(0, 60 * 24 * 400))


# Sender rule: text before the first colon (after at least one character)
# that is followed by a white-space character.
SPLIT = re.compile(r"(.+?):[\t\n\x0b\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000](.*)\Z", re.S)


def render(messages, crlf):
    start = datetime.datetime(2022, 12, 30, 0, 0)
    out, expected = ["Preamble line\n"], []
    for sender, text, minutes in messages:
        ts = start + datetime.timedelta(minutes=minutes)
        hour12 = ts.hour % 12 or 12
        header = f"{ts.day}/{ts.month}/{ts.year % 100:02d}, {hour12}:{ts.minute:02d} {'pm' if ts.hour >= 12 else 'am'}"
        end = "\r\n" if crlf else "\n"
        rest = (f"{sender}: {text}" if sender else text).replace("\n", end)
        out.append(f"{header} - {rest}{end}")
        split = SPLIT.match(rest)
        expected.append((header, ts) + ((split.group(1), split.group(2)) if split else ("group_notification", rest)))
    return "".join(out), expected


@settings(
    max_examples=6, deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate],
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(st.lists(st.tuples(st.lists(message, max_size=8), st.booleans()), min_size=1, max_size=12))
def test_render_then_parse(spark, chats):
    rendered = [render(messages, crlf) for messages, crlf in chats]
    rows = PA.parse_exports(exports_df(spark, [text for text, _ in rendered])).orderBy("export_id", "seq").collect()
    got = {}
    for r in rows:
        got.setdefault(r.export_id, []).append((r.ts_raw, r.ts, r.sender, r.message))
    for i, (_, expected) in enumerate(rendered):
        assert got.get(i + 1, []) == expected
