"""Propagates moderators' fraud labels to authors who reviewed the same course on the same day."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.clock import epoch_day
from starledger.functions.records import AUTHOR
from starledger.functions.sql import aliased_columns
from starledger.operators.dedup import deduplicate_reviews
from starledger.operators.joins import lookup_join
from starledger.operators.moderation import get_review_labels
from starledger.scratch import materialize

# Iterations in one query plan reuse the edge shuffles; materializing the risks keeps that plan short.
CHECKPOINT_INTERVAL = 5

_GROUP_KEY = ["course_id", "day"]


def propagate_risk(
    log: DataFrame,
    verdicts: DataFrame,
    num_iterations: int = 10,
    prior_weight: float = 0.5,
) -> DataFrame:
    """Return each author's prior (the fraud rate of their labelled reviews) and propagated risk.

    Each iteration assigns every (course, day) group the mean risk of its authors, and every author a
    weighted average of their prior and their groups' mean risk. Propagating through groups avoids
    generating author pairs, so each iteration is linear in the number of reviews.
    """
    reviews = materialize(
        deduplicate_reviews(
            log, f"{AUTHOR} AS name", "course_id", f"{epoch_day('created')} AS day"
        )
        .where("name IS NOT NULL")
        .join(get_review_labels(verdicts), "review_id", "left")
    )
    # Use each author's first record id as a surrogate key, so the iterations process no strings.
    author_aggs = aliased_columns(
        author="min(record_id)", prior_risk="coalesce(avg(int(is_fraud)), 0D)"
    )
    authors = materialize(reviews.groupBy("name").agg(*author_aggs))
    edges = reviews.select("name", *_GROUP_KEY).distinct()
    edges = materialize(lookup_join(edges, authors, ["name"]).drop("name"))

    risk_expr = (
        f"{prior_weight}D * min(prior_risk) + {1 - prior_weight}D * avg(group_risk)"
    )
    author_risks = authors.selectExpr("author", "prior_risk AS risk")
    edge_risks = edges.withColumnRenamed("prior_risk", "risk")
    for iteration in range(1, num_iterations + 1):
        group_risks = edge_risks.groupBy(*_GROUP_KEY).agg(
            *aliased_columns(group_risk="avg(risk)")
        )
        author_risks = (
            lookup_join(edges, group_risks, _GROUP_KEY)
            .groupBy("author")
            .agg(*aliased_columns(risk=risk_expr))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 and iteration < num_iterations:
            author_risks = materialize(author_risks)
        edge_risks = lookup_join(edges, author_risks, ["author"])
    return authors.join(author_risks, "author").selectExpr(
        "name AS display_name", "prior_risk", "risk"
    )
