"""Route scoring requests to a model or to a cold-start fallback.

A request is ``warm`` if both its user and its business have ratings. The ``fallback`` is the user's mean
rating for the ``new_business`` route, and the neutral rating for ``new_user`` and ``both_new``.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.functions.stars import NEUTRAL_STARS
from starcast.operators.index import NODE_PAIR, RatingIndex
from starcast.operators.ratings import compute_mean_ratings
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

ROUTE_AND_FALLBACK_EXPRS = (
    """CASE WHEN user_mean IS NULL THEN if(business_mean IS NULL, 'both_new', 'new_user')
            ELSE if(business_mean IS NULL, 'new_business', 'warm') END AS route""",
    f"CASE WHEN user_mean IS NULL THEN {NEUTRAL_STARS}D WHEN business_mean IS NULL THEN user_mean END AS fallback",
)


def cold_start_routing(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``route`` and ``fallback`` columns to ``pairs``. The fallback is null for warm pairs."""
    with_means = pairs
    for entity_type in NODE_PAIR:
        with_means = lookup(
            with_means,
            compute_mean_ratings(ratings, entity_type),
            f"{entity_type}_id",
            like=pairs,
        )
    return with_means.selectExpr(*pairs.columns, *ROUTE_AND_FALLBACK_EXPRS)


@dataclass(frozen=True)
class Requests:
    """Scoring requests resolved against a rating index. A model scores each distinct ``warm`` pair once."""

    columns: list[str]
    routed: DataFrame
    warm: DataFrame

    @classmethod
    def of(
        cls, pairs: DataFrame, index: RatingIndex, drop_cols: Sequence[str] = ()
    ) -> "Requests":
        """Build requests from id pairs. Ids in ``drop_cols`` are dropped after the lookup and omitted from results."""
        indexed = index.with_nodes(pairs).drop(*drop_cols)
        routed = materialize(
            indexed.selectExpr("*", *ROUTE_AND_FALLBACK_EXPRS), "routed", compact=True
        )
        stat_cols = (
            "user_degree",
            "business_degree",
            "business_mean",
            "business_varies",
        )
        warm = routed.filter("route = 'warm'").select(*NODE_PAIR, *stat_cols).distinct()
        return cls(
            pairs.drop(*drop_cols).columns,
            routed,
            materialize(warm, "warm", compact=True),
        )

    @classmethod
    def of_nodes(cls, pairs: DataFrame, index: RatingIndex) -> "Requests":
        """Build all-warm requests from distinct pairs of ``user`` and ``business`` index nodes with ``user_degree``."""
        warm = materialize(
            lookup(pairs, index.businesses.drop("business_id"), "business"),
            "warm",
            compact=True,
        )
        return cls(
            pairs.columns,
            warm.selectExpr("*", "'warm' AS route", "double(NULL) AS fallback"),
            warm,
        )

    def answer(self, scores: DataFrame, *expressions: str) -> DataFrame:
        """Return every input row with SQL ``expressions`` evaluated over its routing and, if warm, its ``scores``."""
        return lookup(self.routed, scores, NODE_PAIR).selectExpr(
            *self.columns, *expressions
        )
