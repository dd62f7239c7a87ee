"""Evaluation metrics for predictions and estimates, measured against reference SQL over the same tables."""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from galley.sql import expand_dependencies
from tests.comparing import connect


def query_result(result: DataFrame, sql: str, data_dir: str) -> pd.DataFrame:
    """Run `sql` with the job's output registered as the table `result`."""
    connection = connect(data_dir)
    connection.register("result", result.toArrow())
    return connection.sql(expand_dependencies(sql)).df()


def sentiment_accuracy(predictions_df: DataFrame, data_dir: str) -> float:
    sql = """-- uses: fact_reviews
    SELECT avg((predicted_sentiment = sentiment)::INT) FROM result JOIN fact_reviews USING (review_id)"""
    return query_result(predictions_df, sql, data_dir).iat[0, 0]


def issue_f1_scores(tags_df: DataFrame, data_dir: str) -> dict[str, float]:
    sql = """-- uses: fact_reviews
    WITH truth AS (UNPIVOT (SELECT review_id, COLUMNS('^issue_(delivery|food_quality|pricing|portion_size)$')
                            FROM fact_reviews) ON COLUMNS(* EXCLUDE review_id) INTO NAME flag VALUE complained)
    SELECT issue, 2 * count_if(flagged AND complained) / (count_if(flagged) + count_if(complained)) AS f1
    FROM result JOIN truth ON result.review_id = truth.review_id AND flag = 'issue_' || issue GROUP BY issue"""
    return dict(query_result(tags_df, sql, data_dir).to_numpy())


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    ranks = scores.rank()
    num_positives = is_positive.sum()
    return (ranks[is_positive].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~is_positive).sum()
    )


def clustering_quality(segments: pd.DataFrame) -> tuple[float, float]:
    """Return the fraction of customers assigned to their nearest centroid and the fraction of variance unexplained."""
    log_features = np.log1p(
        segments[["recency_days", "frequency", "spend"]].astype(float)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(segments["segment"]).mean()
    sq_distances = ((points.to_numpy()[:, None] - centroids.to_numpy()[None]) ** 2).sum(
        axis=2
    )
    assigned_sq_distances = sq_distances[
        np.arange(len(points)), centroids.index.get_indexer(segments["segment"])
    ]
    return (
        assigned_sq_distances <= sq_distances.min(axis=1) + 1e-9
    ).mean(), assigned_sq_distances.sum() / (points**2).to_numpy().sum()


def forecast_error_ratio(forecasts_df: DataFrame, data_dir: str) -> float:
    """Return the absolute error relative to a seasonal naive baseline that repeats the week before the forecast."""
    sql = """-- uses: fact_orders
    WITH daily AS (SELECT restaurant_id, order_date, sum(total_amount) AS revenue FROM fact_orders GROUP BY ALL),
    first_day AS (SELECT min(forecast_date) FROM result),
    naive AS (
        SELECT result.*, coalesce(revenue, 0) AS repeated
        FROM result LEFT JOIN daily ON daily.restaurant_id = result.restaurant_id
         AND order_date = forecast_date - (7 * (1 + (forecast_date - (FROM first_day)) // 7))::INT
    )
    SELECT sum(abs(forecast_revenue - actual_revenue)) / sum(abs(repeated - actual_revenue)) FROM naive"""
    return query_result(forecasts_df, sql, data_dir).iat[0, 0]


def recommendation_hits(
    recommendations_df: DataFrame, training_cutoff: date, data_dir: str
) -> pd.Series:
    """Count hits for the model and for a popularity baseline, plus already-purchased and missing recommendations."""
    sql = f"""-- uses: fact_orders, fact_order_items
    WITH purchases AS (
        SELECT DISTINCT customer_id, item_id, line.order_date < '{training_cutoff}' AS is_early
        FROM (SELECT DISTINCT order_id, customer_id FROM fact_orders) JOIN fact_order_items AS line USING (order_id)
    ),
    early AS (SELECT customer_id, item_id FROM purchases WHERE is_early),
    later AS (SELECT customer_id, item_id FROM purchases WHERE NOT is_early),
    popular AS (
        SELECT customer_id, item_id
        FROM (SELECT DISTINCT customer_id FROM early)
        CROSS JOIN (SELECT item_id, count(*) AS buyers FROM early GROUP BY item_id)
        ANTI JOIN early USING (customer_id, item_id)
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY buyers DESC, item_id) <= 5
    )
    SELECT (SELECT count(*) FROM result SEMI JOIN later USING (customer_id, item_id)) AS hits,
           (SELECT count(*) FROM popular SEMI JOIN later USING (customer_id, item_id)) AS popular_hits,
           (SELECT count(*) FROM result SEMI JOIN early USING (customer_id, item_id)) AS already_tried,
           (SELECT count(*) FROM popular) - (SELECT count(DISTINCT (customer_id, item_id)) FROM result) AS missing"""
    return query_result(recommendations_df, sql, data_dir).iloc[0]
