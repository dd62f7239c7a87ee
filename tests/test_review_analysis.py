"""Tests for review classification. Reviews, model replies and the API key are synthetic; no service is called."""

import io
import json
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from galley.functions.reviews import REVIEW_INSTRUCTION
from galley.learning.language_model import run_classify_reviews_by_language_model
from galley.operators.lexicon import DEFAULT_LEXICON, Lexicon, classify_reviews
from galley.plans import facts, review_analysis
from galley.schemas import REVIEWS
from galley.session import default_settings, estimated_bytes, materialize
from galley.sources.parquet import ParquetFolder
from galley.sources.sinks import run_available_now
from galley.sources.text_models import ChatEndpoint, Refusal
from tests.building import deliver, make_df, reply, review, read_table_rows
from tests.comparing import assert_same_rows, physical_plan, rows

ENDPOINT = ChatEndpoint(
    "https://models.example/chat", "reader", attempts=3, first_wait_seconds=0
)


def verdicts(spark, texts, *fields, lexicon=DEFAULT_LEXICON) -> dict:
    classified = classify_reviews(
        make_df(spark, REVIEWS, [review(text=text) for text in texts]), lexicon
    )
    return {
        row.review_text: tuple(row.verdict[name] for name in fields)
        for row in classified.collect()
    }


@pytest.fixture
def counted_analysis(spark):
    """Return an analysis function backed by an always-positive stub model, and an accumulator counting its prompts."""
    prompt_count = spark.sparkContext.accumulator(0)
    positive_reply = reply()

    def stub_model(prompts):
        prompt_count.add(len(prompts))
        return [positive_reply] * len(prompts)

    return (
        lambda reviews: facts.analyze_with_model(reviews, lambda: stub_model)
    ), prompt_count


@pytest.fixture
def service(monkeypatch):
    """Mock HTTP calls to fail with the given statuses, then echo the prompt in uppercase. Requests are recorded."""

    def install_mock(
        *statuses: int, headers: dict | None = None, body: bytes = b""
    ) -> list:
        requests = []

        def mock_urlopen(request, timeout):
            requests.append(request)
            if len(requests) <= len(statuses):
                status = statuses[len(requests) - 1]
                raise urllib.error.HTTPError(
                    request.full_url, status, "refused", headers or {}, io.BytesIO(body)
                )
            content = json.loads(request.data)["messages"][0]["content"].upper()
            return io.StringIO(
                json.dumps({"choices": [{"message": {"content": content}}]})
            )

        monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
        return requests

    return install_mock


def test_lexicon_handles_negation_and_word_boundaries(spark):
    cases = {
        "Not... FRESH, and cold": (-2, "negative", "not fresh"),
        "Never bland. Lovely!": (1, "positive", ""),
        "Tasty, tasty, but stale": (1, "positive", "stale"),
        "The latest knot fresh2go": (1, "positive", ""),
        "": (0, "neutral", ""),
    }
    assert (
        verdicts(spark, cases, "score", "sentiment", "issue_food_quality_reason")
        == cases
    )


def test_supports_custom_lexicon(spark):
    lexicon = Lexicon(
        good=["leise"],
        bad={"noise": ["laut"]},
        missed={"noise": ["leise"]},
        negations=["nicht"],
    )
    actual = verdicts(
        spark, ["Nicht leise", "nicht laut"], "score", "issue_noise", lexicon=lexicon
    )
    assert actual == {"Nicht leise": (-1, True), "nicht laut": (0, False)}
    with pytest.raises(ValueError, match="can never match"):
        Lexicon(good=["so-so"], bad={}, missed={}, negations=[])


def test_model_replies_stay_aligned_with_reviews(spark, awkward_dir):
    texts = {
        row["review_id"]: row["review_text"]
        for row in read_table_rows(awkward_dir, "reviews")
    }
    expected = [
        (
            (key, None, None)
            if text is None
            else (key, REVIEW_INSTRUCTION + text, json.dumps({"chars": len(text)}))
        )
        for key, text in texts.items()
    ]
    assert_same_rows(
        rows(review_analysis.run_query_review_model(spark, awkward_dir)), expected
    )


def test_validation_rules_do_not_duplicate_model_calls(spark, counted_analysis):
    analyze, prompt_count = counted_analysis
    reviews = make_df(
        spark, REVIEWS, [review("V1"), review("V2", text=""), review("V3", text=None)]
    )
    assert (
        len(facts.fact_reviews(reviews, analyze).collect()) == prompt_count.value == 2
    )


def test_resumed_stream_classifies_only_new_reviews(
    spark, tmp_path, warehouse, counted_analysis
):
    analyze, prompt_count = counted_analysis
    target = warehouse.silver.table("verdicts")
    for new_ids in (["V1", "V2"], [], ["V3"]):
        reviews = ParquetFolder(
            spark, deliver(tmp_path, reviews=list(map(review, new_ids)))
        ).read_stream(REVIEWS)
        run_available_now(
            review_analysis.stream_review_classifications(reviews, analyze, target)
        )
    assert target.read().count() == prompt_count.value == 3


def test_large_replies_table_is_prefiltered_with_broadcast_semi_join(spark):
    replies = materialize(
        spark.range(9000).selectExpr(
            "string(id) AS review_id", "string(-id) AS reply_text"
        )
    )
    reviews = make_df(spark, REVIEWS, [review("7"), review("unanswered")])
    analyzed = facts.analyze_from_replies(
        reviews, replies, broadcast_limit=estimated_bytes(replies) - 1
    )
    assert "BroadcastHashJoin LeftSemi" in physical_plan(analyzed)
    assert rows(analyzed.select("review_id", "analysis_json")) == [
        ("7", "-7"),
        ("unanswered", None),
    ]


def test_tasks_use_model_from_session_config(spark, tmp_path):
    # A data URL returns its own content, so it stubs the service without opening a connection.
    response = json.dumps({"choices": [{"message": {"content": reply("negative")}}]})
    settings = {
        review_analysis.MODEL_URL_SETTING: f"data:,{response}",
        review_analysis.MODEL_NAME_SETTING: "grump",
    }
    with default_settings(spark, settings):
        classified = run_classify_reviews_by_language_model(
            spark, deliver(tmp_path, reviews=[review()])
        )
    assert rows(classified.select("classified_by", "sentiment")) == [
        ("grump", "negative")
    ]


def test_endpoint_preserves_prompt_order_and_sends_api_key(service, monkeypatch):
    monkeypatch.setenv(ENDPOINT.key_variable, "made-up-key")
    requests = service()
    assert ENDPOINT(list("abcdefgh")) == list("ABCDEFGH")
    assert requests[0].get_header("Authorization") == "Bearer made-up-key"


def test_endpoint_respects_retry_after_header(service, monkeypatch):
    delays = []
    monkeypatch.setattr(
        "galley.sources.text_models.time", SimpleNamespace(sleep=delays.append)
    )
    service(429, 503, headers={"Retry-After": "7"})
    assert (ENDPOINT.ask("soup"), delays) == ("SOUP", [7, 7])


@pytest.mark.parametrize("statuses", [(400,), (401,), (503, 503, 503)])
def test_endpoint_raises_on_non_retryable_error_or_exhausted_retries(service, statuses):
    requests = service(*statuses)
    with pytest.raises(urllib.error.HTTPError):
        ENDPOINT.ask("soup")
    assert len(requests) == len(statuses)


@pytest.mark.parametrize(
    ("status", "reason"), [(413, "request_too_large"), (400, "context_length_exceeded")]
)
def test_oversized_prompt_returns_refusal_without_truncation(service, status, reason):
    requests = service(status, body=b'{"error": {"code": "context_length_exceeded"}}')
    assert (ENDPOINT.ask("soup"), len(requests)) == (Refusal(reason), 1)
