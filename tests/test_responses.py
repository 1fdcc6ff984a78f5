"""Tests for parsing raw chat model responses. All responses are synthetic."""

from citeloom.operators.replies import parse_responses
from citeloom.sources.datasets import read_folder_stream, read_table
from citeloom.streaming.drain import run_foreach_batch
from tests.support.comparing import collect_sorted_rows
from tests.support.datasets import START_TIME, make_response_body, write_table

VALID_BODY = make_response_body("yes")

CASES = [
    (200, VALID_BODY, ("ok", "yes", "stop", None)),
    (200, f" \n{VALID_BODY}\n", ("ok", "yes", "stop", None)),
    (200, '{"id": 1, "id": 2, ' + VALID_BODY[1:], ("ok", "yes", "stop", None)),
    (200, make_response_body("", 7), ("ok", "", None, None)),
    (200, make_response_body(12), ("no_content", None, "stop", None)),
    (200, '{"choices": []}', ("no_content", None, None, None)),
    (200, VALID_BODY[:-1], ("bad_body", None, None, None)),
    (200, f"{VALID_BODY} x", ("bad_body", None, None, None)),
    (200, f"{VALID_BODY}, 1]", ("bad_body", None, None, None)),
    (200, f"[{VALID_BODY}]", ("bad_body", None, None, None)),
    (200, '{"score": NaN}', ("bad_body", None, None, None)),
    (200, None, ("bad_body", None, None, None)),
    (429, '{"error": {"code": "slow_down"}}', ("http_error", None, None, "slow_down")),
    (500, VALID_BODY, ("http_error", None, "stop", None)),
    (None, None, ("no_response", None, None, None)),
]


def test_responses_parse_identically_in_batch_and_streaming(spark, tmp_path):
    def collect_outcomes(parsed_df):
        columns = ("qid", "outcome", "answer", "finish_reason", "error_code")
        return [row[1:] for row in collect_sorted_rows(parsed_df, *columns)]

    calls = [
        (qid, 1, START_TIME, status, body)
        for qid, (status, body, _) in enumerate(CASES)
    ]
    write_table(tmp_path / "log" / "chat_replies.parquet", "chat_replies", calls)
    log_dir = str(tmp_path / "log")
    expected = [case[2] for case in CASES]
    stream_outcomes = []

    assert (
        collect_outcomes(parse_responses(read_table(spark, log_dir, "chat_replies")))
        == expected
    )
    stream_df = parse_responses(read_folder_stream(spark, log_dir, "chat_replies"))
    run_foreach_batch(
        stream_df,
        str(tmp_path / "checkpoint"),
        lambda batch_df: stream_outcomes.extend(collect_outcomes(batch_df)),
    )
    assert stream_outcomes == expected
