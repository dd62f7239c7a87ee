"""Tests for the ML models, evaluated on held-out data. The hand-written reviews are synthetic."""

from datetime import date, timedelta
from itertools import product
from operator import itemgetter

import pytest
from pyspark.sql.functions import col

from galley.learning import (
    customers,
    forecast,
    language_model,
    recommendations,
    review_classifiers,
    themes,
)
from galley.plans.chain_data import ChainData
from galley.plans.review_analysis import run_classify_reviews_by_lexicon
from galley.schemas import RESTAURANTS
from galley.session import checkpoint, create_literal_df
from tests import scoring
from tests.building import at, deliver, line, order, reply, review, read_table_rows
from tests.comparing import assert_same_rows, rows


def write_review_data(tmp_path, examples: list[tuple[str, str]], **overrides) -> str:
    """Write (review text, model reply) pairs to a data directory and return its path."""
    reviews = [
        review(f"V{index:03d}", text, **overrides)
        for index, (text, _) in enumerate(examples)
    ]
    replies = [
        {"review_id": row["review_id"], "reply_text": text}
        for row, (_, text) in zip(reviews, examples)
    ]
    return deliver(tmp_path, reviews=reviews, model_replies=replies)


def test_sentiment_accuracy_on_held_out_reviews(spark, large_dir):
    predictions = review_classifiers.run_learn_review_sentiment(spark, large_dir)
    assert scoring.sentiment_accuracy(predictions, large_dir) >= 0.85


def test_issue_f1_scores_on_held_out_reviews(spark, large_dir):
    scores = scoring.issue_f1_scores(
        review_classifiers.run_learn_review_issues(spark, large_dir), large_dir
    )
    assert len(scores) == 4 and min(scores.values()) >= 0.8


def test_classifies_empty_and_unseen_text_after_single_class_training(spark, tmp_path):
    write_review_data(
        tmp_path, [("Lovely soup", reply())] * 5, review_timestamp=at(days=-30)
    )
    new_reviews = [
        review("blank", ""),
        review("unseen", "美味しい", review_timestamp=None),
        review("mute", None),
    ]
    predictions = rows(
        review_classifiers.run_learn_review_sentiment(
            spark, deliver(tmp_path, reviews=new_reviews)
        )
    )
    assert [row[:2] for row in predictions] == [
        ("blank", "positive"),
        ("unseen", "positive"),
    ]
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)


def test_ngram_model_outperforms_lexicon_on_held_out_reviews(
    spark, data_dir, tmp_path, warehouse
):
    get_timestamp = itemgetter("review_timestamp")
    sorted_reviews = sorted(
        filter(get_timestamp, read_table_rows(data_dir, "reviews")), key=get_timestamp
    )
    train_reviews = sorted_reviews[:-400]
    test_reviews = sorted_reviews[-400:]

    def compute_accuracy(predictions) -> float:
        test_df = predictions.filter(
            col("review_id").isin([row["review_id"] for row in test_reviews])
        )
        return scoring.sentiment_accuracy(
            test_df.withColumnRenamed("sentiment", "predicted_sentiment"), data_dir
        )

    # The first run trains the model, and the second only runs inference.
    for batch in (train_reviews, test_reviews):
        source_dir = deliver(tmp_path, reviews=batch)
        predictions = language_model.run_classify_reviews_by_language_model(
            spark, source_dir, warehouse
        )
    assert (
        compute_accuracy(predictions)
        >= 0.75
        > compute_accuracy(run_classify_reviews_by_lexicon(spark, data_dir))
    )


def test_ngram_model_extracts_issue_reasons_only_from_negative_sentences(
    spark, tmp_path, warehouse
):
    ratings = {
        "Lovely soup. The bill was fair.": 5,
        "Awful soup. The courier got lost.": 1,
    }
    train_reviews = [
        review(f"V{i}{rating}", text, rating=rating)
        for text, rating in ratings.items()
        for i in range(5)
    ]
    language_model.run_classify_reviews_by_language_model(
        spark, deliver(tmp_path, reviews=train_reviews), warehouse
    )
    source_dir = deliver(
        tmp_path,
        reviews=[review("new", "The bill was fair! The courier got lost", rating=None)],
    )
    predictions = language_model.run_classify_reviews_by_language_model(
        spark, source_dir, warehouse
    )
    reasons = predictions.filter("review_id = 'new'").select(
        "classified_by", "issue_delivery_reason", "issue_pricing"
    )
    assert (predictions.count(), rows(reasons)) == (
        11,
        [("ngram_model", "The courier got lost", False)],
    )


def test_themes_distinguish_new_complaints_from_known_issues(spark, tmp_path):
    examples = [
        *[("The music was deafening. We had soup.", reply("negative"))] * 20,
        *[("We had soup. Stale bread!", reply("negative", issue_food_quality=True))]
        * 15,
        ("Never stale bread.", reply("negative")),
        *[("We had soup. Lovely.", reply())] * 60,
    ]
    result = themes.run_discover_complaint_themes(
        spark, write_review_data(tmp_path, examples)
    )
    assert rows(
        result.groupBy("theme", "theme_reviews", "fixed_issue", "quote").count()
    ) == [
        ("(other)", 1, None, None, 1),
        ("music deafening", 20, None, "The music was deafening", 20),
        ("stale bread", 15, "food_quality", "Stale bread", 15),
    ]


def test_returns_all_themes_meeting_minimum_support(spark, tmp_path):
    complaints = [
        f"x{first}{second} y{first}{second}"
        for first, second in product("abcdefgh", repeat=2)
    ]
    examples = [(text, reply("negative")) for text in complaints] * 6 + [
        ("Lovely soup", reply())
    ] * 1500
    result = themes.run_discover_complaint_themes(
        spark, write_review_data(tmp_path, examples)
    )
    assert rows(result.groupBy("theme").count()) == [(text, 6) for text in complaints]


def test_segments_meet_clustering_quality_thresholds(spark, data_dir):
    segments = customers.run_customer_segments(spark, data_dir).toPandas()
    nearest_centroid_rate, unexplained_variance = scoring.clustering_quality(segments)
    assert set(segments.segment) == set(range(5))
    assert nearest_centroid_rate >= 0.95 and unexplained_variance <= 0.35


def test_identical_customers_share_a_segment_even_if_other_segments_are_empty(
    spark, tmp_path
):
    spend = {"C1": "10.00", "C2": "10.00", "C3": "900.00"}
    orders = [
        order(cid, total, customer_id=cid, order_timestamp=at(days=len(total)))
        for cid, total in spend.items()
    ]
    segments = customers.run_customer_segments(
        spark, deliver(tmp_path, historical_orders=orders)
    )
    first, second, third = (
        row.segment for row in segments.orderBy("customer_id").collect()
    )
    assert first == second != third


def test_churn_predictions_meet_auc_and_calibration_thresholds(spark, data_dir):
    predictions = customers.run_predict_customer_churn(spark, data_dir).toPandas()
    assert (
        scoring.area_under_roc(predictions.churn_probability, predictions.churned)
        >= 0.8
    )
    assert predictions.churn_probability.mean() == pytest.approx(
        predictions.churned.mean(), abs=0.1
    )


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_dir):
    assert (
        scoring.forecast_error_ratio(
            forecast.run_forecast_restaurant_revenue(spark, large_dir), large_dir
        )
        <= 0.9
    )


def test_weekly_seasonality_uses_full_history(spark):
    monday = date(2026, 4, 6)
    old_rows = [
        ("R1", monday - timedelta(weeks=weeks), 1000, 9000.0) for weeks in range(30, 60)
    ]
    recent_rows = [
        ("R1", monday - timedelta(days=days), 10, 90.0) for days in range(1, 183)
    ]
    schema = "restaurant_id string, order_date date, order_rows int, revenue double"
    daily_df = create_literal_df(spark, old_rows + recent_rows, schema)
    revenue_by_weekday = [
        revenue
        for *_, revenue in rows(forecast.forecast_weekday_revenue(daily_df, monday))
    ]
    assert revenue_by_weekday[0] > 2 * revenue_by_weekday[1]


def test_future_orders_do_not_leak_into_churn_or_forecasts(spark, awkward_dir):
    data = ChainData(spark, awkward_dir)
    cutoff = date(2026, 4, 1)
    orders = checkpoint(data.fact_orders())
    for predict in (
        lambda df: customers.predict_customer_churn(df, cutoff).drop("churned"),
        lambda df: forecast.forecast_restaurant_revenue(
            data.read(RESTAURANTS), df, cutoff
        ).drop("actual_revenue"),
    ):
        assert_same_rows(
            rows(predict(orders)),
            rows(predict(orders.filter(col("order_date") < cutoff))),
        )


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    result = recommendations.run_recommend_dishes(spark, large_dir)
    metrics = scoring.recommendation_hits(
        result, recommendations.TRAINING_CUTOFF, large_dir
    )
    assert metrics.hits > metrics.popular_hits
    assert metrics.already_tried == metrics.missing == 0


def test_customers_differing_only_in_rare_items_get_different_recommendations(spark):
    popular_items = [f"common{i}" for i in range(300)]
    baskets = {f"regular{i}": popular_items for i in range(100)}
    baskets |= {
        "tea": ["tea"],
        "tea and cake": ["tea", "cake"],
        "soup": ["soup"],
        "soup and bread": ["soup", "bread"],
    }
    orders = create_literal_df(
        spark, zip(baskets, baskets), "order_id string, customer_id string"
    )
    purchases = [
        (order_id, item_id)
        for order_id, item_ids in baskets.items()
        for item_id in item_ids
    ]
    lines = create_literal_df(spark, purchases, "order_id string, item_id string")
    result = recommendations.recommend_dishes(orders, lines, picks=1, tastes=3).filter(
        "customer_id IN ('tea', 'soup')"
    )
    assert rows(result.select("customer_id", "item_id")) == [
        ("soup", "bread"),
        ("tea", "cake"),
    ]


def test_recommendation_count_is_limited_by_unpurchased_items(spark, tmp_path):
    baskets = {"everything": "ABC", "little": "A"}
    train_orders = [
        order(
            customer_id,
            lines=list(map(line, item_ids)),
            customer_id=customer_id,
            order_timestamp=at(days=-30),
        )
        for customer_id, item_ids in baskets.items()
    ]
    post_cutoff_order = order("O9", lines=[line("D")], customer_id="newcomer")
    result = recommendations.run_recommend_dishes(
        spark, deliver(tmp_path, historical_orders=[*train_orders, post_cutoff_order])
    )
    assert rows(result.select("customer_id", "pick_rank")) == [
        ("little", 1),
        ("little", 2),
    ]
    assert rows(result.select("item_id")) == [("B",), ("C",)]
