"""Conversation starts and replies, worked out by hand."""

from datetime import datetime

from chatlake.operators.conversations import conversation_starters, reply_influence


def test_starts_replies_and_delays(spark):
    # A made-up chat. Six hours of silence continue a conversation, a minute more starts one.
    times = [(0, "08:00", "Ann"), (1, "08:02", "Bob"), (2, "08:02", "Ann"), (3, "14:02", "Bob"), (4, "20:03", "Bob"), (5, "20:04", "Bob")]
    rows = [(1, seq, datetime.fromisoformat(f"2021-03-28 {at}"), who) for seq, at, who in times] + [(1, 6, None, "Cy"), (2, 0, datetime(2021, 1, 1), "Ann")]
    found = conversation_starters(spark.createDataFrame(rows, "export_id long, seq long, ts timestamp_ntz, sender string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, "Ann", 2, 1, 1, 0.0), (1, "Bob", 4, 1, 2, 181.0), (2, "Ann", 1, 1, 0, None)]


def test_influence_of_those_who_are_answered(spark):
    # A made-up chat: Bob and Cy answer Ann, Ann answers Bob once, and Dee is alone after a long silence.
    said = ["Ann", "Bob", "Ann", "Cy", "Cy", "Ann", "Bob"]
    rows = [(1, i, datetime(2021, 1, 1, 8, i), who) for i, who in enumerate(said)] + [(1, 9, datetime(2021, 2, 1), "Dee"), (2, 0, datetime(2021, 1, 1), "Ann")]
    got = {(r.export_id, r.sender): r for r in reply_influence(spark.createDataFrame(rows, "export_id long, seq long, ts timestamp_ntz, sender string")).collect()}
    assert {k: (r.answers, r.answered_by) for k, r in got.items()} == {(1, "Ann"): (3, 2), (1, "Bob"): (1, 1), (1, "Cy"): (1, 1), (1, "Dee"): (0, 0), (2, "Ann"): (0, 0)}
    # Worked out by repeating the walk: Ann goes to Bob or Cy, both go back to Ann, Dee goes anywhere.
    rank = dict.fromkeys(["Ann", "Bob", "Cy", "Dee"], 0.25)
    for _ in range(500):
        anywhere = (0.15 * (1 - rank["Dee"]) + rank["Dee"]) / 4
        rank = {"Ann": anywhere + 0.85 * (rank["Bob"] + rank["Cy"]), "Bob": anywhere + 0.425 * rank["Ann"], "Cy": anywhere + 0.425 * rank["Ann"], "Dee": anywhere}
    assert all(abs(got[1, who].influence - share) < 1e-9 for who, share in rank.items()) and got[2, "Ann"].influence == 1
