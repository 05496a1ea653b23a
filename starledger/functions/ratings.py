"""Expressions for rating strings. A leading ``-`` marks a retraction, which reverses a review."""

from starledger.functions.sql import full_match

UNSIGNED_PATTERN = "[0-9]+([.][0-9]+)?"
SIGNED_PATTERN = f"-?{UNSIGNED_PATTERN}"

# Rating strings for each star count column. Other numbers contribute only to the count and sum.
RATINGS_BY_STAR_COLUMN = {
    "count_five_stars": ("5.0",),
    "count_four_stars": ("4.0", "4.5"),
    "count_three_stars": ("3.0", "3.5"),
    "count_two_stars": ("2.0", "2.5"),
    "count_one_star": ("1.0", "1.5"),
    "count_zero_star": ("0.5",),
}

IS_SIGNED_NUMBER = full_match("rating", SIGNED_PATTERN)
IS_UNSIGNED_NUMBER = full_match("rating", UNSIGNED_PATTERN)
IS_RETRACTION = "contains(rating, '-')"

RATING_VALUE = "try_cast(rating AS DOUBLE)"
RATING_WEIGHT = f"IF({IS_RETRACTION}, -1L, 1L)"
NEGATED_RATING = "IF(startswith(rating, '-'), substr(rating, 2), concat('-', rating))"


def star_weight(star_col: str) -> str:
    """Return a rating's contribution to ``star_col``: 1 for a match, -1 for its retraction, or 0."""
    rating_literals = ", ".join(
        f"'{rating}'" for rating in RATINGS_BY_STAR_COLUMN[star_col]
    )
    retraction_literals = ", ".join(
        f"'-{rating}'" for rating in RATINGS_BY_STAR_COLUMN[star_col]
    )
    return f"IF(rating IN ({rating_literals}), 1L, IF(rating IN ({retraction_literals}), -1L, 0L))"
