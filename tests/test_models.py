"""Tests that evaluate models on held-out reviews or against a closed-form solution."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import expr

from starledger.functions.clock import timestamp_literal
from starledger.models import anomaly, fraud
from starledger.plans import training
from starledger.queries import TRAINING_CUTOFF, common_sql, learning
from starledger.schemas import REVIEW_LOG_SCHEMA
from starledger.sources.tables import read_table, stream_files
from starledger.streaming.job import await_queries
from starledger.streaming.learned import start_model_screening
from tests.support import (
    DAY,
    NOW,
    assert_same,
    write_stream_file,
    make_review_log,
    read_rows,
    make_record,
    run_sql,
    split,
    collect_sorted_values,
)


@pytest.fixture
def sample_dir(samples):
    return str(samples / "sf0.01")


def join_labels(scores_pdf, data_dir):
    return scores_pdf.merge(run_sql(f"FROM {common_sql.LABELS}", data_dir).to_pandas())


def area_under_roc(scores, is_fraud):
    n_positive = is_fraud.sum()
    n_negative = (~is_fraud).sum()
    return (scores.rank()[is_fraud].sum() - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )


def test_adjusted_ratings_match_closed_form_ridge_solution(spark, data_dir):
    columns = f"course_id, {common_sql.AUTHOR} AS author, rating::DOUBLE AS stars"
    reviews_pdf = run_sql(
        f"SELECT {columns} FROM {common_sql.FIRST_DELIVERIES}", data_dir
    ).to_pandas()
    course_codes, course_ids = reviews_pdf.course_id.factorize()
    author_codes, author_names = reviews_pdf.author.factorize()
    n_effects = len(course_ids) + len(author_names)
    global_mean = reviews_pdf.stars.mean()
    normal_matrix = 5.0 * np.eye(n_effects)
    rhs = np.zeros(n_effects)
    for course_idx, author_idx, stars in zip(
        course_codes, author_codes, reviews_pdf.stars
    ):
        effect_indices = (
            [course_idx]
            if author_idx < 0
            else [course_idx, len(course_ids) + author_idx]
        )
        normal_matrix[np.ix_(effect_indices, effect_indices)] += 1
        rhs[effect_indices] += stars - global_mean
    solution = np.linalg.solve(normal_matrix, rhs)
    expected = [
        {
            "course_id": int(course_id),
            "review_count": int((course_codes == course_idx).sum()),
            "raw_average": reviews_pdf.stars[course_codes == course_idx].mean(),
            "adjusted_rating": global_mean + solution[course_idx],
        }
        for course_idx, course_id in enumerate(course_ids)
    ]
    assert_same(
        learning.bias_adjusted_ratings(spark, data_dir), expected, tolerance=1e-7
    )


def test_fraud_model_ranks_held_out_reviews_without_label_leakage(
    spark, tmp_path, sample_dir
):
    reviews_df = read_table(spark, sample_dir, "reviews")
    verdicts_df = read_table(spark, sample_dir, "fraud_labels")
    scores_df = training.train_fraud_model(
        reviews_df, verdicts_df, TRAINING_CUTOFF, f"{tmp_path}/run"
    )
    test_pdf = join_labels(
        scores_df.where("split = 'test'").drop("is_fraud").toPandas(), sample_dir
    )
    roc_auc = area_under_roc(test_pdf.fraud_score, test_pdf.is_fraud)
    assert roc_auc > 0.9
    metrics = json.loads((tmp_path / "run" / "quality").read_text())
    assert metrics["area_under_roc"] == pytest.approx(roc_auc, abs=0.005)

    flipped_after_cutoff = expr(
        f"is_fraud = (labeled_at < {timestamp_literal(TRAINING_CUTOFF)})"
    )
    retrained_scores_df = fraud.train_and_score(
        reviews_df,
        verdicts_df.withColumn("is_fraud", flipped_after_cutoff),
        TRAINING_CUTOFF,
        f"{tmp_path}/other",
    )
    assert_same(
        retrained_scores_df.drop("is_fraud"), scores_df.drop("is_fraud"), tolerance=1e-6
    )


def test_fraud_model_scores_all_edge_case_reviews(spark, awkward_dir):
    scores_df = learning.fraud_model(spark, awkward_dir)
    expected_sql = f"SELECT review_id, course_id FROM {common_sql.FIRST_DELIVERIES}"
    in_range_df = scores_df.where("fraud_score BETWEEN 0 AND 1").select(
        "review_id", "course_id"
    )
    assert_same(in_range_df, run_sql(expected_sql, awkward_dir))


def test_model_screening_has_high_precision_and_reuses_model_on_restart(
    spark, tmp_path, sample_dir, job
):
    history_df = read_table(spark, sample_dir, "reviews")
    verdicts_df = read_table(spark, sample_dir, "fraud_labels")
    # The restart gets no verdicts, so retraining would produce an unusable model.
    batches = split(read_rows(sample_dir, "reviews"), 2)
    for rows, labels_df in zip(batches, (verdicts_df, verdicts_df.limit(0))):
        write_stream_file(tmp_path / "log", "reviews", rows)
        review_stream = stream_files(spark, f"{tmp_path}/log", REVIEW_LOG_SCHEMA)
        await_queries(
            start_model_screening(
                review_stream,
                history_df,
                labels_df,
                TRAINING_CUTOFF,
                f"{tmp_path}/out",
                job,
            )
        )

    routed_df = spark.read.parquet(f"{tmp_path}/out")
    expected_sql = f"SELECT record_id FROM {common_sql.NON_RETRACTIONS} WHERE arrived_at >= '2025-04-01'"
    assert_same(routed_df.select("record_id"), run_sql(expected_sql, sample_dir))
    routed_pdf = routed_df.select("review_id", "fraud_score", "route").toPandas()
    threshold = fraud.ScreeningModel(spark, job.folder(spark, "model")).threshold
    is_flagged = routed_pdf.route == "fraud"
    assert (is_flagged == (routed_pdf.fraud_score > threshold)).all()
    assert 0.02 < is_flagged.mean() < 0.09
    assert join_labels(routed_pdf[is_flagged], sample_dir).is_fraud.mean() > 0.85


def test_text_model_beats_mean_baseline_on_held_out_reviews(
    spark, tmp_path, sample_dir
):
    reviews_df = read_table(spark, sample_dir, "reviews")
    predictions_pdf = training.train_text_rating(
        reviews_df, TRAINING_CUTOFF, str(tmp_path)
    ).toPandas()
    text_reviews_sql = f"""SELECT review_id, content, rating::DOUBLE AS stars, created < '2025-04-01' AS early
        FROM {common_sql.FIRST_DELIVERIES} WHERE content <> ''"""
    reviews_pdf = run_sql(text_reviews_sql, sample_dir).to_pandas()
    test_pdf = reviews_pdf[~reviews_pdf.early].merge(predictions_pdf)
    assert len(test_pdf) == len(predictions_pdf) == (~reviews_pdf.early).sum()

    residuals = test_pdf.stars - test_pdf.predicted_rating
    baseline_rmse = np.sqrt(
        ((test_pdf.stars - reviews_pdf.stars[reviews_pdf.early].mean()) ** 2).mean()
    )
    assert np.sqrt((residuals**2).mean()) < 0.7 * baseline_rmse
    assert (test_pdf.mismatch == (residuals.abs() >= 2)).all()
    assert (test_pdf.groupby("content").predicted_rating.nunique() == 1).all()
    metrics = json.loads((tmp_path / "quality").read_text())
    assert metrics["baseline_error"] == pytest.approx(baseline_rmse)


def test_anomaly_scores_detect_fraud_without_labels(spark, sample_dir):
    scores_pdf = learning.review_anomaly_scores(spark, sample_dir).toPandas()
    ranked_pdf = scores_pdf.sort_values("anomaly_rank")
    assert ranked_pdf.anomaly_rank.tolist() == list(range(1, len(scores_pdf) + 1))
    assert ranked_pdf.anomaly_score.diff().max() < 1e-8
    labeled_pdf = join_labels(scores_pdf, sample_dir)
    assert area_under_roc(labeled_pdf.anomaly_score, labeled_pdf.is_fraud) > 0.85


def test_anomaly_scores_report_most_anomalous_aspect(spark):
    rows = [
        make_record(n, "4.5", author=f"Author {n}", created=NOW - n * DAY)
        for n in range(50)
    ]
    rows[3]["rating"] = "0.5"
    rows[7]["content"] = "BUY IT NOW!!!"
    top_anomalies_df = anomaly.compute_anomaly_scores(
        make_review_log(spark, rows)
    ).where("anomaly_rank <= 2")
    assert collect_sorted_values(top_anomalies_df, "review_id", "main_aspect") == [
        (3, "rating"),
        (7, "text"),
    ]
