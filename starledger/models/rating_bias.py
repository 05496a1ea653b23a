"""Course ratings adjusted for author bias, with small samples shrunk toward the global mean.

The model is ``rating = mean + course effect + author effect``, fitted by ridge regression. There is
one unknown per course and author, too many for a coefficient vector on one machine. The author
effects are therefore eliminated from the normal equations, and the remaining system over courses is
solved by the conjugate gradient method, with every vector stored in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starledger.functions import ratings
from starledger.functions.records import AUTHOR
from starledger.functions.sql import double_literal, aliased_columns
from starledger.operators.dedup import deduplicate_reviews
from starledger.operators.joins import lookup_join
from starledger.scratch import materialize

MAX_ITERATIONS = 500


def compute_bias_adjusted_ratings(
    log: DataFrame, l2_penalty: float = 5.0, tolerance: float = 1e-7
) -> DataFrame:
    """Return each course's review count, raw mean and ``adjusted_rating`` within ``tolerance``.

    ``l2_penalty`` regularizes the effects. It acts like that many extra reviews at the global mean.
    """
    if l2_penalty <= 0:
        raise ValueError("The penalty must be positive for the effects to be unique.")
    author_course_totals = materialize(
        deduplicate_reviews(
            log, f"{AUTHOR} AS author", "course_id", f"{ratings.RATING_VALUE} AS value"
        )
        .groupBy("author", "course_id")
        .agg(
            *aliased_columns(
                reviews="count(*)", total="sum(value)", first_record="min(record_id)"
            )
        )
    )
    global_mean = double_literal(
        author_course_totals.selectExpr("sum(total) / sum(reviews)").first()[0] or 0.0
    )
    regularized_count = f"sum(reviews) + {double_literal(l2_penalty)}"
    centered_sum = f"sum(total - reviews * {global_mean})"

    # An author's effect is (centered_sum - their courses' effects) / regularized_count. Substituting
    # it into the course equations couples two courses by the product of the author's weights on them.
    author_aggs = aliased_columns(
        number="min(first_record)",
        scale=f"sqrt({regularized_count})",
        surplus=centered_sum,
        courses="count(*)",
    )
    authors = (
        author_course_totals.where("author IS NOT NULL")
        .groupBy("author")
        .agg(*author_aggs)
    )
    weighted_df = materialize(
        lookup_join(author_course_totals, authors, ["author"], "left").selectExpr(
            "*", "reviews / scale AS weight"
        )
    )
    equations = weighted_df.groupBy("course_id").agg(
        *aliased_columns(
            review_count="sum(reviews)",
            raw_average="sum(total) / sum(reviews)",
            own=f"{regularized_count} - sum(IF(courses = 1, weight * weight, 0))",
            diagonal=f"{regularized_count} - sum(coalesce(weight * weight, 0))",
            residual=f"{centered_sum} - sum(coalesce(weight * surplus / scale, 0))",
        )
    )
    couplings = weighted_df.where("courses > 1").selectExpr(
        "number AS author", "course_id", "weight"
    )

    def matvec(courses: DataFrame) -> DataFrame:
        author_sums = (
            lookup_join(couplings, courses.select("course_id", "guess"), ["course_id"])
            .groupBy("author")
            .agg(*aliased_columns(pull="sum(weight * guess)"))
        )
        coupling_terms = (
            lookup_join(couplings, author_sums, ["author"])
            .groupBy("course_id")
            .agg(*aliased_columns(coupled="sum(weight * pull)"))
        )
        product_expr = "own * guess - coalesce(coupled, 0) AS product"
        return courses.join(coupling_terms, "course_id", "left").selectExpr(
            *courses.columns, product_expr
        )

    # The matrix is diagonally dominant by a margin of the penalty, which bounds the error.
    solution_df = _solve_conjugate_gradient(
        materialize(equations), matvec, tolerance * l2_penalty
    )
    return solution_df.selectExpr(
        "course_id",
        "review_count",
        "raw_average",
        f"{global_mean} + solution AS adjusted_rating",
    )


def _solve_conjugate_gradient(
    equations: DataFrame, matvec: Callable[[DataFrame], DataFrame], max_residual: float
) -> DataFrame:
    """Add the ``solution`` of a linear system given its ``diagonal`` and right-hand side, ``residual``.

    ``matvec`` adds ``product``, the matrix times the column ``guess``. This is the variant of
    Chronopoulos and Gear (1989), which needs one matrix-vector product and one reduction per iteration.
    """
    static_cols = [name for name in equations.columns if name != "residual"]
    state = equations.selectExpr(
        "*", "0D AS solution", "0D AS direction", "0D AS image"
    )
    prev_gamma = alpha = None
    for _ in range(MAX_ITERATIONS):
        state = materialize(
            matvec(state.selectExpr("*", "residual / diagonal AS guess"))
        )
        gamma, delta, residual_norm = state.selectExpr(
            "sum(residual * guess)", "sum(product * guess)", "max(abs(residual))"
        ).first()
        if residual_norm is None or residual_norm <= max_residual:
            return state
        beta = gamma / prev_gamma if prev_gamma else 0.0
        alpha = gamma / (delta - (beta * gamma / alpha if alpha else 0.0))
        prev_gamma = gamma
        direction_expr = f"(guess + {double_literal(beta)} * direction)"
        direction_product_expr = f"(product + {double_literal(beta)} * image)"
        state = state.selectExpr(
            *static_cols,
            f"solution + {double_literal(alpha)} * {direction_expr} AS solution",
            f"residual - {double_literal(alpha)} * {direction_product_expr} AS residual",
            f"{direction_expr} AS direction",
            f"{direction_product_expr} AS image",
        )
    raise ArithmeticError(
        f"The effects did not converge in {MAX_ITERATIONS} iterations."
    )
