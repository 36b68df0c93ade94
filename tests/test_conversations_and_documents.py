"""Reply pairing and document chunking on small hand-built tickets."""

from __future__ import annotations

import pytest

from deskpulse.plans import jobs
from deskpulse.settings import Settings
from tests.tables import t, write_tables

ACCOUNT = "acme"
USERS = [
    {"id": 1, "source_relation": ACCOUNT, "role": "end-user"},
    {"id": 2, "source_relation": ACCOUNT, "role": "agent"},
    {"id": 3, "source_relation": ACCOUNT, "role": "admin"},
]


def comment(cid, ticket, user, at, public=True, body="x"):
    return {"id": cid, "source_relation": ACCOUNT, "ticket_id": ticket, "user_id": user, "created": t(at),
            "public": public, "body": body}


def test_reply_times_of_a_conversation(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 10, "source_relation": ACCOUNT, "created_at": t("2024-01-02 10:00"), "status": "open"}],
        "users": USERS,
        "ticket_comment": [
            comment(1, 10, 1, "2024-01-02 10:00"),
            comment(2, 10, 1, "2024-01-02 10:05"),
            comment(3, 10, 2, "2024-01-02 10:20"),
            comment(4, 10, 1, "2024-01-02 11:00"),
            comment(5, 10, 3, "2024-01-02 11:10"),
            comment(6, 10, 2, "2024-01-02 11:30", public=False),
        ],
    })
    row = jobs.reply_time_calendar(spark, folder).collect()[0]
    assert row["first_reply_time_calendar_minutes"] == pytest.approx(20.0)
    assert row["total_reply_time_calendar_minutes"] == pytest.approx(30.0)
    counts = jobs.conversation_metrics(spark, folder).collect()[0]
    assert counts["count_public_agent_comments"] == 2
    assert counts["count_internal_comments"] == 1
    assert counts["count_ticket_handoffs"] == 2
    assert counts["is_two_touch_resolution"] and not counts["is_one_touch_resolution"]


def test_unanswered_wait_and_unknown_author(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 11, "source_relation": ACCOUNT, "created_at": t("2024-01-03 08:00"), "status": "open"}],
        "users": USERS,
        "ticket_comment": [
            comment(1, 11, 1, "2024-01-03 08:00"),
            comment(2, 11, 99, "2024-01-03 08:30"),
        ],
    })
    pairs = jobs.reply_pairs(spark, folder).collect()
    assert len(pairs) == 1
    assert pairs[0]["agent_responded_at"] is None and pairs[0]["reply_time_calendar_minutes"] is None
    assert [r["comment_id"] for r in jobs.classify_comments(spark, folder).collect()] == [1]


def test_chunks_pack_passages_in_time_order(spark, scratch):
    # Three passages of 6 tokens each (24 characters) under a limit of 10 tokens.
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 12, "source_relation": ACCOUNT, "created_at": t("2024-01-04 08:00"), "status": "open",
                    "subject": "Printer", "requester_id": 1}],
        "users": USERS,
        "ticket_comment": [comment(i, 12, 1, f"2024-01-04 {8 + i:02d}:00", body="a" * 24) for i in range(1, 4)],
    })
    chunks = jobs.document_chunks(spark, folder, Settings(max_tokens=10)).orderBy("chunk_index").collect()
    assert [(r["chunk_index"], r["passage_count"], r["chunk_tokens"]) for r in chunks] == [(0, 1, 6.0), (1, 2, 12.0)]
    docs = jobs.build_ticket_documents(spark, folder, Settings(max_tokens=10)).collect()
    assert {r["chunk_index"] for r in docs} == {0, 1}
    assert all("Printer" in r["chunk"] for r in docs)


def test_long_comment_is_cut_to_the_token_limit(spark, scratch):
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 13, "source_relation": ACCOUNT, "created_at": t("2024-01-04 08:00"), "status": "open"}],
        "users": USERS,
        "ticket_comment": [comment(1, 13, 1, "2024-01-04 09:00", body="é" * 50)],
    })
    row = jobs.comment_passages(spark, folder, Settings(max_tokens=10)).collect()[0]
    assert row["body_length"] == 50
    assert row["comment_tokens"] == pytest.approx(10.0)
    assert row["is_truncated"]


def test_documents_keep_the_whole_text_of_long_comments(spark, scratch):
    body = "".join(chr(97 + k % 26) for k in range(95))
    folder = write_tables(spark, scratch, {
        "ticket": [{"id": 14, "source_relation": ACCOUNT, "created_at": t("2024-01-04 08:00"), "status": "open", "subject": "Printer", "requester_id": 1}],
        "users": USERS,
        "ticket_comment": [comment(1, 14, 1, "2024-01-04 09:00", body=body)],
    })
    docs = jobs.build_ticket_documents(spark, folder, Settings(max_tokens=10)).orderBy("chunk_index").collect()
    assert "".join(p.split(":\n")[-1] for r in docs for p in r["chunk"].split("\n\n")[1:]) == body
