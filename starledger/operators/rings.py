"""Detect rings of authors who repeatedly review the same courses on the same days.

A *visit* is a distinct (author, course, UTC day). Two authors are linked if they share visits for
at least three courses. A self-join on course and day would be quadratic for popular courses, so
links are found with an exact set-overlap join that avoids hot keys:

* Authors with identical visits are collapsed into a single representative.
* Two authors become a candidate pair only if they share two visits, neither at either author's most
  popular course (the prefix filter of Chaudhuri et al., 2006). Linked authors always qualify.
* Visit pairs shared by many authors are extended with a third visit, so only true links match.
* The few high-activity authors would generate too many combinations. They are joined on their less
  popular courses instead (the size-aware split of Deng et al., 2018).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.clock import epoch_day
from starledger.functions.records import AUTHOR, IS_REVIEW
from starledger.functions.sql import aliased_columns
from starledger.operators.components import connected_components
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize

MIN_SHARED_COURSES = 3

# Authors with more visits than this use the lookup path. Affects performance only.
HIGH_ACTIVITY_THRESHOLD = 100

# Visit pairs shared by more authors than this are extended to triples. Affects performance only.
HOT_COMBINATION_THRESHOLD = 16

_COURSE_DAY_KEYS = ["course_id", "day"]


def find_author_rings(
    review_log: DataFrame, prolific_visits: int = HIGH_ACTIVITY_THRESHOLD
) -> DataFrame:
    """Return each linked author with their ring id, ring size and number of direct links.

    A ring's id is the minimum ``review_id`` across its authors.
    """
    visits = materialize(
        review_log.where(f"{IS_REVIEW} AND {AUTHOR} IS NOT NULL")
        .groupBy(
            *aliased_columns(
                author=AUTHOR, course_id="course_id", day=epoch_day("created")
            )
        )
        .agg(*aliased_columns(first_review="min(review_id)"))
    )
    shared_visits = materialize(_filter_shared_activity(visits))
    high_activity_visits = shared_visits.where(f"visits > {prolific_visits}")
    visit_sets = (
        shared_visits.where(f"visits <= {prolific_visits}")
        .groupBy("author", "first_review")
        .agg(
            *aliased_columns(
                stops="sort_array(collect_list(struct(crowding, course_id, day)))"
            )
        )
    )
    author_groups = visit_sets.groupBy("stops").agg(
        *aliased_columns(leader="min(author)", twins="count(*)")
    )
    singletons = high_activity_visits.selectExpr(
        "author", "first_review", "author AS leader", "1L AS twins"
    )
    grouped_authors = lookup_join(visit_sets, author_groups, ["stops"])
    authors = materialize(
        grouped_authors.unionByName(singletons.distinct(), allowMissingColumns=True)
    )

    representatives = authors.where("author = leader").select(
        "author", "twins", "stops"
    )
    links = _find_links_by_combination(representatives.where("stops IS NOT NULL"))
    if not high_activity_visits.isEmpty():
        representative_visits = lookup_join(
            shared_visits, representatives.drop("stops"), ["author"]
        )
        links = links.unionByName(
            _find_links_by_lookup(
                high_activity_visits, representative_visits, prolific_visits
            )
        )
    return _assign_rings(authors, materialize(links))


def _filter_shared_activity(visits: DataFrame) -> DataFrame:
    """Keep visits shared with another author, for authors with enough such courses to be linked."""
    shared_course_days = (
        visits.groupBy(*_COURSE_DAY_KEYS)
        .agg(*aliased_columns(visitors="count(*)"))
        .where("visitors > 1")
        .selectExpr(
            *_COURSE_DAY_KEYS, "max(visitors) OVER (PARTITION BY course_id) AS crowding"
        )
    )
    shared_visits = lookup_join(
        visits.drop("first_review"), shared_course_days, _COURSE_DAY_KEYS
    )
    eligible_authors = (
        shared_visits.groupBy("author")
        .agg(*aliased_columns(visits="count(*)", courses="count(DISTINCT course_id)"))
        .where(f"courses >= {MIN_SHARED_COURSES}")
        .join(
            visits.groupBy("author").agg(
                *aliased_columns(first_review="min(first_review)")
            ),
            "author",
        )
    )
    return lookup_join(shared_visits, eligible_authors.drop("courses"), ["author"])


def _find_links_by_combination(authors: DataFrame) -> DataFrame:
    """Find links by prefix filtering. ``stops`` must be sorted by ascending course popularity."""
    prefix_expr = (
        "filter(stops, stop -> stop.course_id <> element_at(stops, -1).course_id)"
    )
    second_visits_expr = (
        "filter(quieter, stop -> stop > one AND stop.course_id <> one.course_id)"
    )
    # A hash collision only adds a candidate, and every candidate is verified.
    visit_pairs = materialize(
        authors.selectExpr("author", f"{prefix_expr} AS quieter")
        .selectExpr("*", "explode(quieter) AS one")
        .selectExpr("author", "one", f"explode({second_visits_expr}) AS other")
        .selectExpr("author", "xxhash64(one, other) AS combination", "other")
    )
    hot_pairs = (
        visit_pairs.groupBy("combination")
        .count()
        .where(f"count > {HOT_COMBINATION_THRESHOLD}")
    )
    flagged_pairs = lookup_join(visit_pairs, hot_pairs, ["combination"], "left")
    third_visits_expr = (
        "filter(stops, stop -> stop > other AND stop.course_id <> other.course_id)"
    )
    visit_triples = (
        flagged_pairs.where("count IS NOT NULL")
        .join(authors, "author")
        .selectExpr(
            "author",
            f"explode(transform({third_visits_expr}, stop -> xxhash64(combination, stop)))",
        )
    )
    combinations = (
        flagged_pairs.where("count IS NULL")
        .select("author", "combination")
        .union(visit_triples)
    )
    # Force a sort-merge join: Spark's size estimate ignores the explodes, so it might broadcast.
    candidates = (
        combinations.toDF("a", "combination")
        .join(combinations.toDF("b", "combination").hint("merge"), "combination")
        .where("a < b")
        .select("a", "b")
        .distinct()
    )
    shared_course_count = (
        "size(array_distinct(array_intersect(a_stops, b_stops).course_id))"
    )
    with_left_visits = lookup_join(
        candidates, authors.toDF("a", "a_twins", "a_stops"), ["a"]
    )
    return (
        lookup_join(with_left_visits, authors.toDF("b", "b_twins", "b_stops"), ["b"])
        .where(f"{shared_course_count} >= {MIN_SHARED_COURSES}")
        .select("a", "b", "a_twins", "b_twins")
    )


def _find_links_by_lookup(
    high_activity_visits: DataFrame,
    representative_visits: DataFrame,
    prolific_visits: int,
) -> DataFrame:
    """Find the distinct links that involve at least one high-activity author.

    Linked authors must share a visit outside the high-activity author's two most popular courses,
    so only pairs that do are checked against those two courses.
    """
    left_visits = high_activity_visits.selectExpr(
        "author AS a", *_COURSE_DAY_KEYS, "crowding"
    )
    right_visits = representative_visits.selectExpr(
        "author AS b", *_COURSE_DAY_KEYS, "twins AS b_twins", "visits"
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY a ORDER BY crowding DESC, course_id) AS place"
    )
    hot_courses = (
        left_visits.drop("day")
        .distinct()
        .selectExpr("a", "course_id", rank_expr)
        .where(f"place < {MIN_SHARED_COURSES}")
    )
    match_cols = ("a", "b", "b_twins", "course_id")
    prefix_matches = materialize(
        lookup_join(left_visits, hot_courses, ["a", "course_id"], "left_anti")
        .join(right_visits, _COURSE_DAY_KEYS)
        .where(f"visits <= {prolific_visits} OR a < b")
        .select(*match_cols)
        .distinct()
    )
    hot_courses_by_author = hot_courses.groupBy("a").agg(
        *aliased_columns(courses="collect_list(course_id)")
    )
    hot_course_matches = (
        lookup_join(
            prefix_matches.select("a", "b").distinct(), hot_courses_by_author, ["a"]
        )
        .selectExpr("a", "b", "explode(courses) AS course_id")
        .join(right_visits, ["b", "course_id"])
        .join(left_visits, ["a", *_COURSE_DAY_KEYS], "left_semi")
    )
    return (
        prefix_matches.union(hot_course_matches.select(*match_cols))
        .groupBy("a", "b", "b_twins")
        .agg(*aliased_columns(courses="count(DISTINCT course_id)"))
        .where(f"courses >= {MIN_SHARED_COURSES}")
        .selectExpr("a", "b", "1L AS a_twins", "b_twins")
    )


def _assign_rings(authors: DataFrame, links: DataFrame) -> DataFrame:
    """Derive each author's ring and link count from the links between group representatives."""
    linked_representatives = (
        links.selectExpr("stack(2, a, b_twins, b, a_twins) AS (leader, partners)")
        .groupBy("leader")
        .agg(*aliased_columns(partners="sum(partners)"))
        .join(connected_components(links).toDF("leader", "root"), "leader")
    )
    members = (
        lookup_join(authors, linked_representatives, ["leader"], "left")
        .selectExpr(
            "author AS display_name",
            "first_review",
            "coalesce(root, leader) AS root",
            "coalesce(partners, 0) + twins - 1 AS link_count",
        )
        .where("link_count > 0")
    )
    rings = members.groupBy("root").agg(
        *aliased_columns(ring_id="min(first_review)", ring_size="count(*)")
    )
    ring_members = lookup_join(members, rings, ["root"])
    return ring_members.select("display_name", "ring_id", "ring_size", "link_count")
