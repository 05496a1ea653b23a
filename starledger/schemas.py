"""Schemas for the input tables and the records exchanged between jobs."""

LIFETIME_FEED = "long-term-stats"
RECENT_FEED = "recent-stats"
FEEDS = (LIFETIME_FEED, RECENT_FEED)

REVIEW_SCHEMA = """
    review_id bigint, title string, content string, rating string,
    created timestamp, modified timestamp,
    reviewer struct<title: string, name: string, display_name: string>,
    course_id bigint, course struct<title: string, url: string>
"""

# A review log record. record_id defines the arrival order.
REVIEW_LOG_SCHEMA = (
    f"record_id bigint, source_partition int, arrived_at timestamp, {REVIEW_SCHEMA}"
)

# Maps the twelve flattened review fields, in record order, to their column paths in the review log.
REVIEW_FIELDS = {
    "review_id": "review_id",
    "title": "title",
    "content": "content",
    "rating": "rating",
    "created": "created",
    "modified": "modified",
    "user_title": "reviewer.title",
    "user_name": "reviewer.name",
    "user_display_name": "reviewer.display_name",
    "course_id": "course_id",
    "course_title": "course.title",
    "course_url": "course.url",
}
OPTIONAL_REVIEW_FIELDS = ("title", "content")

STATISTIC_TYPES = {
    "course_id": "bigint",
    "course_title": "string",
    "average_rating": "double",
    "count_reviews": "bigint",
    "count_five_stars": "bigint",
    "count_four_stars": "bigint",
    "count_three_stars": "bigint",
    "count_two_stars": "bigint",
    "count_one_star": "bigint",
    "count_zero_star": "bigint",
    "last_review_time": "timestamp",
    "sum_rating": "double",
}
STATISTIC_COLUMNS = tuple(STATISTIC_TYPES)
STATISTIC_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in STATISTIC_TYPES.items()
)

# A full-row update for a serving table. The highest update_id per feed and course is current.
STATS_MESSAGES_SCHEMA = (
    f"update_id bigint, feed string, published_at timestamp, {STATISTIC_SCHEMA}"
)

REVIEW_FRAMES_SCHEMA = (
    "frame_id bigint, source_partition int, arrived_at timestamp, payload binary"
)

CRAWLS_SCHEMA = """
    crawl_id bigint, course_id bigint, started_at timestamp, page_size int, reported_count int
"""

FETCHES_SCHEMA = """
    fetch_id bigint, crawl_id bigint, course_id bigint, page_no int,
    fetched_at timestamp, http_status int, body string
"""

FRAUD_LABELS_SCHEMA = (
    "label_id bigint, review_id bigint, is_fraud boolean, labeled_at timestamp"
)

TABLE_SCHEMAS = {
    "reviews": REVIEW_LOG_SCHEMA,
    "review_frames": REVIEW_FRAMES_SCHEMA,
    "crawls": CRAWLS_SCHEMA,
    "api_fetches": FETCHES_SCHEMA,
    "served_lifetime": STATISTIC_SCHEMA,
    "served_recent": STATISTIC_SCHEMA,
    "stats_updates": STATS_MESSAGES_SCHEMA,
    "fraud_labels": FRAUD_LABELS_SCHEMA,
}

# Avro schemas expected by consumers of the review log and the statistics feeds.
_AVRO_TIMESTAMP_MILLIS = {"type": "long", "logicalType": "timestamp-millis"}

_USER_AVRO_SCHEMA = {
    "type": "record",
    "name": "User",
    "fields": [
        {"name": "title", "type": "string"},
        {"name": "name", "type": "string"},
        {"name": "display_name", "type": "string"},
    ],
}

_COURSE_AVRO_SCHEMA = {
    "type": "record",
    "name": "Course",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "title", "type": "string"},
        {"name": "url", "type": "string"},
    ],
}

REVIEW_AVRO_SCHEMA = {
    "type": "record",
    "name": "Review",
    "namespace": "starledger",
    "fields": [
        {"name": "id", "type": "long"},
        {"name": "title", "type": ["null", "string"], "default": None},
        {"name": "content", "type": ["null", "string"], "default": None},
        {"name": "rating", "type": "string"},
        {"name": "created", "type": _AVRO_TIMESTAMP_MILLIS},
        {"name": "modified", "type": _AVRO_TIMESTAMP_MILLIS},
        {"name": "user", "type": _USER_AVRO_SCHEMA},
        {"name": "course", "type": _COURSE_AVRO_SCHEMA},
    ],
}

STATISTIC_AVRO_SCHEMA = {
    "type": "record",
    "name": "CourseStatistic",
    "namespace": "starledger",
    "fields": [
        {"name": "course_id", "type": "long", "default": -1},
        {"name": "course_title", "type": "string", "default": ""},
        {"name": "average_rating", "type": "double", "default": 0},
        {"name": "count_reviews", "type": "long", "default": 0},
        {"name": "count_five_stars", "type": "long", "default": 0},
        {"name": "count_four_stars", "type": "long", "default": 0},
        {"name": "count_three_stars", "type": "long", "default": 0},
        {"name": "count_two_stars", "type": "long", "default": 0},
        {"name": "count_one_star", "type": "long", "default": 0},
        {"name": "count_zero_star", "type": "long", "default": 0},
        {"name": "last_review_time", "type": _AVRO_TIMESTAMP_MILLIS},
        {"name": "sum_rating", "type": "double", "default": 0},
    ],
}
