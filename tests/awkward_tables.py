"""Small edge-case tables with nulls, ties, NaN, exact duplicates and skewed keys. Distinct rows have unique keys.

All texts, numbers, addresses and judge replies are synthetic test data.
"""

import json
import random
import unicodedata
from datetime import timedelta
from pathlib import Path

from tests.support import at, write_tables

NAN, INFINITY = float("nan"), float("inf")
TEXTS = (
    None,
    "",
    " \t　 \x1c\x85",
    "!!! ???",
    "Call 000-123-4567, WWW.a.example!",
    "ok_ay a-b (AD)",
    "12,500원 A-b the IS 이 그림",
    "HTTP://A.B@c.example end url email phone",
    "a@b @x y@ @@@ mail:desk@shop.example.",
    "12345678901234567890 ０００　１２３４ ５６７８ ٠٠٠-١٢٣٤-٥٦٧٨",
    "(광고) 무료 FREE free Free 쿠폰 1+1 aaaaa\r\n무료거부 000-0000-0000",
    unicodedata.normalize("NFD", "café 무료 쿠폰"),
    "café x² ½ ﬁne ㈜ ℌ Ａｂ",
    '"quoted", back\\slash {braces} 100%s\nnext line\rreturn',
    "🎁👍🏽☎ 🎁 무​료 대.출 𝒜𝒜 쿠폰",
    "  https://spam.test/x_x000D_ 대출 casino  ",
    "긴 문장 casino " * 1_200,
)
SENDERS = ("0001", "0001", "0001", "0002", "0003", "0004", "1", "", None)
CLASSES = ("비스팸", "비스팸", "비스팸 ", "스미싱", "표기법준수", "스팸", None)
SCORES = (0.0, 0.1, 0.2, 0.3, 0.5, 0.7, 0.7, 0.9, 1.0, 1.5, -0.1, NAN, None)
RULE_TEXTS = {
    "keyword": (
        "무료",
        "무료",
        "FREE",
        "free",
        "1+1",
        "(광고)",
        "aa",
        "무료 free",
        "쿠폰",
        " ",
        "",
        None,
    ),
    "pattern": (
        r"\d{4}",
        r"^\(광고\)",
        "(?i)www",
        "[!?]{3,}",
        "대[ .]출",
        "🎁",
        "[0-9",
        "*x",
        "",
        None,
    ),
    "Keyword": ("casino",),
}
ANSWERS = (
    "판정: 스팸\n판정 근거: 광고입니다.\n\n덧붙임",
    "판정: 비스팸\n판정 근거: 　첫 줄\r\n\r\n둘째 줄 \n",
    "판정: 비스팸 아니면 판정: 스팸",
    "판정:스팸\n판정 근거:없음",
    "판정 근거: \n\n판정 근거: 둘째",
    "판정: 스팸\n판정 근거: " + "🎁긴 까닭 " * 60,
    "",
)
BODIES = (
    *(
        json.dumps(
            {
                "content": [{"text": answer}],
                "usage": {"input_tokens": 7, "output_tokens": 3},
            }
        )
        for answer in ANSWERS
    ),
    *(
        json.dumps(
            {"content": [{"text": answer}, {"text": "판정: 스팸"}]}, ensure_ascii=False
        )
        for answer in ANSWERS
    ),
    '{"content": [{"text": 5}], "usage": {"input_tokens": "9", "output_tokens": 2.5}}',
    '{"content": [{"text": null}], "usage": {"input_tokens": 4}}',
    '{"content": {"text": "판정: 스팸"}}',
    '{"content": []}',
    '{"content": [{"text": "판정: 스팸"}]} trailing',
    '{"content": [{"text": "판정: 스팸"}], "usage": {"input_tok',
    "{'content': [{'text': '판정: 스팸'}]}",
    '[{"content": [{"text": "판정: 스팸"}]}]',
    "<html>fault</html>",
    "",
    None,
)


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)

    def pick(*options):
        return rng.choice(options)

    def random_timestamp():
        """Sample a timestamp near a day, week, month or year boundary, on a coarse grid so that ties are common."""
        start = pick(
            "2024-12-29 23:58",
            "2024-12-31 14:58",
            "2025-01-15 04:58",
            "2025-02-28 23:58",
            "2025-03-29 12:00",
        )
        return at(start) + timedelta(seconds=30 * rng.randrange(8))

    def random_delay():
        return timedelta(seconds=pick(0, 0, 0, 1, 1, 600, 600.000001, 200_000, -3_600))

    def random_score():
        return pick(*SCORES) if rng.random() < 0.6 else round(rng.random(), 2)

    def with_duplicates(rows):
        all_rows = rows + rng.choices(rows, k=20) + [rows[0]] * (len(rows) // 2)
        return rng.sample(all_rows, len(all_rows))

    def make_envelope():
        return {
            "sender": pick(*SENDERS),
            "recipient": pick("a", "b", "c", "", None),
            "message_type": pick("SMS", "sms", "MMS", "RCS", "SMS ", None),
        }

    def make_message(message_id):
        sent_at = random_timestamp()
        return {
            "message_id": message_id,
            "sent_at": sent_at,
            "queued_at": sent_at + random_delay(),
            "message": pick(*TEXTS),
            **make_envelope(),
        }

    def make_log_row(log_id):
        detected_at = random_timestamp()
        details = {
            name: random_score()
            for name in ("keyword_filter", "pattern_filter", "blacklist", "ml_model")
        }
        return {
            "log_id": log_id,
            "detected_at": detected_at,
            "stored_at": detected_at + random_delay(),
            "is_spam": pick(True, True, False, False, None),
            "spam_score": random_score(),
            "spam_type": pick(*CLASSES),
            "action_taken": pick("passed", "blocked", "tagged"),
            "details": pick(details, details, details, None),
            "detected_patterns": pick(
                None, [], ["a"], ["a", "a", "b"], [None, "b", ""]
            ),
            "processing_time": pick(
                0.0, 0.01, 0.01, rng.random(), rng.random(), -1.0, NAN, INFINITY, None
            ),
            "model_version": pick("1", "1", "2", None) if log_id else "seen once",
            **make_envelope(),
        }

    log_rows = [make_log_row(log_id) for log_id in range(300)]

    def make_feedback(feedback_id):
        log_row = pick(log_rows[1], pick(*log_rows), pick(*log_rows))
        return {
            "feedback_id": feedback_id,
            "log_id": pick(*[log_row["log_id"]] * 8, 9_999, None),
            "submitted_at": log_row["detected_at"]
            + timedelta(seconds=pick(0, 0, 1.9, 86_400, 86_400.000001, -0.5)),
            "user_label": pick(0, 0, 0, 1, 1, 1, -1, None),
            "message": pick(*TEXTS),
        }

    def make_rule():
        kind = pick("keyword", "keyword", "keyword", "pattern", "pattern", "Keyword")
        weight = pick(0.1, 0.1, 0.2, 0.2, 0.35, 0.7, 1.0, 0.0, 1.5, NAN, None)
        return {
            "kind": kind,
            "rule_text": pick(*RULE_TEXTS[kind]),
            "weight": weight,
            "description": pick("why", None),
        }

    def make_labelled_message(row_id):
        sent_time = pick(
            *(
                "2025-03-09 02:30:00",
                "2024-02-29 23:59:59",
                "2025-02-29 00:00:00",
                "2025-01-01 24:00:00",
                "2025-1-1 00:00:00",
            ),
            *(
                "2025-01-01T00:00:00",
                "2025-01-01 00:00:00\n",
                "２０２５-01-01 00:00:00",
                "2025-01-01 23:59:60",
                "",
                None,
            ),
        )
        return {
            "row_id": row_id,
            "sent_time": sent_time,
            "message": pick(*TEXTS),
            "is_spam": pick(0, 0, 0, 1, 1, -1, 2, None),
        }

    def make_spam_report(seq_no):
        return {
            "seq_no": seq_no,
            "content": pick(*TEXTS),
            "human_class": pick(*CLASSES),
            "ai_class": pick(*CLASSES, "유사투자"),
            "ai_model": pick("one", "two", None),
            "uploaded_at_note": pick(None, "", " ", "2025-01-01 00:00:00"),
        }

    def make_judge_reply(call_id):
        return {
            "call_id": call_id,
            "seq_no": pick(3, rng.randrange(130), rng.randrange(130)),
            "judge": pick("alpha", "alpha", "alpha", "beta"),
            "prompt_style": pick("brief", "detailed"),
            "called_at": random_timestamp(),
            "elapsed_seconds": pick(0.5, 2.0, -1.0, NAN, -INFINITY, None),
            "http_status": pick(*[200] * 8, 500, None),
            "body": pick(*BODIES),
        }

    def make_feed_entry():
        return {
            "feed_name": pick("one", "two"),
            "fetched_at": random_timestamp(),
            "sender_text": pick(
                "0001",
                "00-05",
                "0 0 0 5",
                "005",
                f"7{rng.randrange(30)}",
                "00**",
                "０６",
                "06\n",
                "-",
                "",
                None,
            ),
            "expires_text": pick(
                *["2025-03-31T23:59:59Z", "2024-01-01T00:00:00Z"] * 3,
                "2025-02-30T00:00:00Z",
                "2025-03-31 23:59:59",
                "soon",
                "",
                None,
            ),
        }

    return write_tables(
        output_dir,
        relay_messages=with_duplicates(
            [make_message(message_id) for message_id in range(-5, 500)]
        ),
        detection_log=log_rows,
        user_feedback=with_duplicates(
            [make_feedback(feedback_id) for feedback_id in range(500)]
        ),
        labelled_messages=[
            *(make_labelled_message(row_id) for row_id in range(200)),
            *(
                {
                    "row_id": 200 + i,
                    "message": pick("jackpot 무료증정", "jackpot"),
                    "is_spam": 1,
                }
                for i in range(15)
            ),
        ],
        spam_reports=[
            *(make_spam_report(seq_no) for seq_no in range(120)),
            {"seq_no": 200, "content": "only one", "human_class": "single"},
            {"seq_no": 201, "content": None, "human_class": "no content"},
        ],
        judge_replies=[make_judge_reply(call_id) for call_id in range(400)],
        sender_registry=[
            {"sender": "0001", "registered_at": at("2025-01-15 05:00")},
            {"sender": "0002", "registered_at": None},
            {"sender": "", "registered_at": at("2020-01-01")},
        ],
        sender_blacklist=[
            {"entry_id": 1, "sender": "0001", "expires_at": at("2024-12-30 00:00")},
            {"entry_id": 2, "sender": "0001", "expires_at": at("2024-12-31 15:00")},
            {"entry_id": 7, "sender": "0003", "expires_at": None},
            {"entry_id": 4, "sender": "0003", "expires_at": at("2020-01-01")},
        ],
        blacklist_feed=with_duplicates([make_feed_entry() for _ in range(150)]),
        filter_rules=[{"rule_id": rule_id, **make_rule()} for rule_id in range(40)],
        rule_edits=[
            {
                "edit_id": edit_id,
                "rule_id": rng.randrange(25, 45),
                "edited_at": random_timestamp(),
                "edit_type": pick("add", "update", "delete", "ADD"),
                **make_rule(),
            }
            for edit_id in range(80)
        ],
    )
