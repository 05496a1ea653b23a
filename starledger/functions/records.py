"""Record-level predicates and projections for the review log."""

from starledger.functions.clock import EPOCH_SQL
from starledger.functions.ratings import IS_SIGNED_NUMBER, IS_UNSIGNED_NUMBER
from starledger.schemas import OPTIONAL_REVIEW_FIELDS, REVIEW_FIELDS

# Placeholder display name that the service uses for all deleted accounts.
DELETED_ACCOUNT_NAME = "Anonymous Learner"

# Authors have no id, so the display name is the key. Null for empty names and deleted accounts.
AUTHOR = f"IF(reviewer.display_name IN ('', '{DELETED_ACCOUNT_NAME}'), NULL, reviewer.display_name)"

IS_COMPLETE = " AND ".join(
    f"{field} IS NOT NULL"
    for name, field in REVIEW_FIELDS.items()
    if name not in OPTIONAL_REVIEW_FIELDS
)

_HAS_KEY_FIELDS = (
    "review_id IS NOT NULL AND course_id IS NOT NULL AND created IS NOT NULL"
)

# A review or retraction that is valid for aggregation.
IS_COUNTABLE = f"{_HAS_KEY_FIELDS} AND rating IS NOT NULL AND {IS_SIGNED_NUMBER}"

# A countable record that is not a retraction.
IS_REVIEW = f"{_HAS_KEY_FIELDS} AND rating IS NOT NULL AND {IS_UNSIGNED_NUMBER}"

HAS_PLAUSIBLE_TIME = f"created >= {EPOCH_SQL} AND created <= arrived_at"

LOG_POSITION = ("record_id", "source_partition", "arrived_at")

# Columns needed for statistics. Select them before ``foreachBatch`` to enable column pruning.
RATING_RECORD_COLUMNS = (
    *LOG_POSITION,
    "review_id",
    "rating",
    "created",
    "course_id",
    "struct(course.title) AS course",
)

# Projections that flatten the log's nested review into twelve columns and nest it again.
FLAT_REVIEW_COLUMNS = tuple(
    f"{field} AS {name}" for name, field in REVIEW_FIELDS.items()
)
NESTED_REVIEW_COLUMNS = (
    "review_id",
    "title",
    "content",
    "rating",
    "created",
    "modified",
    "struct(user_title AS title, user_name AS name, user_display_name AS display_name) AS reviewer",
    "course_id",
    "struct(course_title AS title, course_url AS url) AS course",
)
