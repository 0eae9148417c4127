"""Item-based collaborative filtering.

Each request is scored from the ``k`` businesses in the user's history that are most similar to the
target business. The similarity measure depends on the number of co-raters (users who rated both):

* zero or one: based on the difference between the businesses' mean ratings;
* two: based on the differences between the co-raters' ratings of the two businesses;
* three or more: the Pearson correlation of the co-raters' ratings.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from starcast.functions.draws import hashed_draw
from starcast.functions.similarity import corated_weight, rating_difference_weight
from starcast.functions.stars import NEUTRAL_STARS, round_float_noise
from starcast.operators.candidates import (
    select_top_k_candidates,
    join_histories_by_business,
    get_user_history,
    join_full_histories,
)
from starcast.operators.corating import (
    HUB_DEGREE,
    symmetrize_pairs,
    covering_links,
    focused_links,
    build_edges,
    compute_moments_for_pairs,
    compute_requested_moments,
    compute_shared_moments,
)
from starcast.operators.index import NODE_PAIR, RatingIndex
from starcast.operators.ordering import top_k
from starcast.operators.routing import Requests
from starcast.operators.skew import (
    TASK_ROWS,
    fits_broadcast,
    lookup,
    estimate_partition_count,
)
from starcast.sources.scratch import materialize

N_NEIGHBORS = 10


@dataclass(frozen=True)
class NeighborModel:
    """User rating histories and similarity weights for business pairs with at least two co-raters.

    All other weights are derived from the two mean ratings and are never stored.
    """

    index: RatingIndex
    corated: DataFrame

    @classmethod
    def fit(
        cls, index: RatingIndex, pair_moments: DataFrame | None = None
    ) -> "NeighborModel":
        """Fit a full model, or a smaller one from ``pair_moments`` covering only the pairs specific requests need."""
        if pair_moments is None:
            pair_moments = compute_shared_moments(
                build_edges(index.cells, "business"), 2
            )
        return cls._of_pairs(
            index, pair_moments.withColumn("corated_weight", corated_weight())
        )

    @classmethod
    def from_similarities(
        cls, index: RatingIndex, similarities: DataFrame
    ) -> "NeighborModel":
        """Build a model from a stored ``corated_similarity`` table computed on the same ratings."""
        pairs = similarities
        for side in "ab":
            nodes = index.businesses.selectExpr(
                f"business_id AS business_{side}", f"business AS {side}"
            )
            pairs = lookup(pairs, nodes, f"business_{side}", "inner", like=similarities)
        return cls._of_pairs(
            index,
            pairs.withColumnsRenamed(
                {"n_corated": "n_shared", "weight": "corated_weight"}
            ),
        )

    @classmethod
    def _of_pairs(cls, index: RatingIndex, pairs: DataFrame) -> "NeighborModel":
        """Materialize each pair once and read it in both directions. A union lets Spark estimate the doubled size."""
        value_cols = ("n_shared", "corated_weight")
        weights = materialize(
            pairs.select("a", "b", *value_cols), "corated", compact=True
        )
        return cls(
            index,
            weights.union(weights.select("b", "a", *value_cols)).toDF(
                "business", "neighbor", *value_cols
            ),
        )

    def like_minded(self) -> DataFrame:
        """Return positively correlated business pairs, matching what ``similarity.like_minded`` would recompute."""
        correlated = self.corated.filter("n_shared >= 3").filter(
            round_float_noise("corated_weight") > 0
        )
        return correlated.withColumnsRenamed(
            {"neighbor": "peer", "corated_weight": "weight"}
        )

    def neighbors(self, requests: Requests, k: int = N_NEIGHBORS) -> DataFrame:
        """Return the top ``k`` rated businesses by signed weight for each distinct warm request."""
        warm, cells = requests.warm, self.index.cells
        if fits_broadcast(warm) or fits_broadcast(self.corated):
            return _top_neighbors_by_lookup(warm, cells, self.corated, k)
        n_requests, n_candidates = warm.selectExpr(
            "count(*)", "coalesce(sum(user_degree), 0)"
        ).first()
        if n_candidates > HUB_DEGREE * n_requests:
            return _top_neighbors_by_lookup(warm, cells, self.corated, k)

        # Rank each business in a single task, except hot keys with too many candidate and weight rows.
        row_counts = warm.select("business", "user_degree").union(
            self.corated.selectExpr("business", "1")
        )
        rows_per_business = row_counts.groupBy("business").agg(
            F.sum("user_degree").alias("n_rows")
        )
        hot_keys = materialize(
            rows_per_business.filter(f"n_rows > {TASK_ROWS}").select("business"),
            "busy-targets",
        )
        request_subset, weights = (
            lookup(df, hot_keys, "business", "left_anti") for df in (warm, self.corated)
        )
        # Count weights too: they are sorted with the candidates and dominate when a full model scores few requests.
        n_partitions = estimate_partition_count(
            warm.sparkSession, n_candidates + self.corated.count()
        )
        regular_neighbors = _select_top_neighbors(
            join_histories_by_business(request_subset, cells, weights, n_partitions), k
        )
        if hot_keys.isEmpty():
            return regular_neighbors
        request_subset, weights = (
            lookup(df, hot_keys, "business", "left_semi") for df in (warm, self.corated)
        )
        return regular_neighbors.unionByName(
            _top_neighbors_by_lookup(
                materialize(request_subset, "busy-requests"), cells, weights, k
            )
        )

    def predict(self, pairs: DataFrame, k: int = N_NEIGHBORS) -> DataFrame:
        """See :func:`item_cf_predict`."""
        return self.score(
            Requests.of(pairs, self.index), k, {"cf_prediction": weighted_rating_expr()}
        )

    def score(
        self, requests: Requests, k: int, agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """See :func:`predict_variants`."""
        scores = self.score_warm(requests, k, agg_exprs)
        predictions = (f"coalesce(fallback, {name}) AS {name}" for name in agg_exprs)
        return requests.answer(
            scores, "route", "coalesce(user_degree, 0) AS n_rated", *predictions
        )

    def score_warm(
        self, requests: Requests, k: int, agg_exprs: Mapping[str, Column]
    ) -> DataFrame:
        """Return ``user``, ``business`` and one column per aggregate expression for each distinct warm request."""
        return (
            self.neighbors(requests, k)
            .groupBy(*NODE_PAIR)
            .agg(*(agg_exprs[name].alias(name) for name in agg_exprs))
        )


def weighted_rating_expr(k: int | None = None) -> Column:
    """Build the aggregate for the unclipped weighted rating over a request's neighbours, or only the top ``k``."""
    rank_filter = "" if k is None else f"FILTER (WHERE neighbor_rank <= {k})"
    return expr(
        f"coalesce(try_divide(sum(weight * stars) {rank_filter}, sum(abs(weight)) {rank_filter}), {NEUTRAL_STARS}D)"
    )


def item_cf_predict(
    ratings: DataFrame,
    pairs: DataFrame,
    k: int = N_NEIGHBORS,
    without: Sequence[str] = (),
) -> DataFrame:
    """Add ``cf_prediction``, ``route`` and the user's ``n_rated`` to every row of ``pairs``.

    String ids dominate the row size, so the id columns listed in ``without`` are dropped after the index lookup.
    """
    return predict_variants(
        ratings, pairs, k, {"cf_prediction": weighted_rating_expr()}, without
    )


def predict_variants(
    ratings: DataFrame,
    pairs: DataFrame,
    k: int,
    agg_exprs: Mapping[str, Column],
    without: Sequence[str] = (),
) -> DataFrame:
    """Add one prediction column per entry in ``agg_exprs``, all computed from the same top ``k`` neighbours.

    Each expression aggregates a request's rows from :meth:`NeighborModel.neighbors`; see :func:`weighted_rating_expr`.
    """
    index, requests, edges = _prepare_scoring_inputs(ratings, pairs, without=without)
    return _fit_neighbor_model(index, requests, edges).score(requests, k, agg_exprs)


def sampled_cf_predict(
    ratings: DataFrame,
    pairs: DataFrame,
    k: int = N_NEIGHBORS,
    history_size: int = 128,
    audience_size: int = 500,
) -> DataFrame:
    """Approximate :func:`item_cf_predict` with bounded work per request and per hot business pair.

    A very active user's history is hash-sampled by id to about ``history_size`` businesses, and weights
    are computed only for the remaining pairs. If very active users would dominate that computation,
    at most ``audience_size`` of them are used per pair. Results are deterministic, and exact for
    requests that neither kind of sampling affects.
    """
    # The decision to sample co-raters is based on the workload of the requested businesses only.
    index, requests, edges = _prepare_scoring_inputs(ratings, pairs, focused_links)
    # Short histories are always kept in full, so only long ones need string ids for hashing.
    has_long_history = col("user_degree") > history_size
    users_to_sample = requests.warm.filter(has_long_history).select("user").distinct()
    long_histories = lookup(
        index.cells.filter(has_long_history), users_to_sample, "user", "left_semi"
    )
    sampled_cells = index.with_ids(
        long_histories, user_id="user", business_id="business"
    ).filter(hashed_draw("user_id", "business_id") * col("user_degree") < history_size)
    sampled_cells = materialize(
        sampled_cells.select(*index.cells.columns), "drawn-cells", compact=True
    )
    capped_degree = least("user_degree", lit(history_size))
    sampled_index = replace(
        index,
        cells=index.cells.filter(~has_long_history)
        .union(sampled_cells)
        .withColumn("user_degree", capped_degree),
    )
    requests = replace(
        requests, warm=requests.warm.withColumn("user_degree", capped_degree)
    )

    candidate_pairs = join_full_histories(
        requests.warm, get_user_history(sampled_index.cells)
    ).selectExpr("business AS a", "neighbor AS b")
    pair_moments = compute_moments_for_pairs(
        edges, candidate_pairs.filter("a <> b"), hub_sample=audience_size
    ).filter("n_shared >= 2")
    scored = NeighborModel.fit(sampled_index, pair_moments).score(
        requests, k, {"cf_prediction": weighted_rating_expr()}
    )
    return scored.drop("n_rated").fillna(NEUTRAL_STARS, "cf_prediction")


def compute_required_similarities(ratings: DataFrame, pairs: DataFrame) -> DataFrame:
    """Compute the weight and co-rater count of every business pair needed to score ``pairs``."""
    index, requests, edges = _prepare_scoring_inputs(ratings, pairs)
    history = get_user_history(index.cells)
    pair_weights = _compute_corated_weights(
        edges, join_full_histories(requests.warm, history)
    )
    neighbors = index.businesses.selectExpr(
        "business AS neighbor",
        "business_id AS neighbor_id",
        "business_mean AS neighbor_mean",
    )
    # Keep rows narrow for the neighbour join: one column holds either the weight or the mean needed to compute it.
    uses_means = expr("business <> neighbor AND corated_weight IS NULL")
    with_business = lookup(
        pair_weights, index.businesses, "business", like=index.cells
    ).select(
        "neighbor",
        _n_corated(),
        uses_means.alias("by_means"),
        _similarity_weight(by_means=col("business_mean")).alias("figure"),
        "business_id",
    )
    return lookup(with_business, neighbors, "neighbor", like=history).select(
        least("business_id", "neighbor_id").alias("business_a"),
        greatest("business_id", "neighbor_id").alias("business_b"),
        "n_corated",
        when(col("by_means"), _mean_difference_weight("figure"))
        .otherwise(col("figure"))
        .alias("weight"),
    )


def explain_neighbors(
    ratings: DataFrame, pairs: DataFrame, k: int = N_NEIGHBORS
) -> DataFrame:
    """Return the neighbours used to score each distinct warm request, with their weights and the user's ratings."""
    index, requests, edges = _prepare_scoring_inputs(ratings, pairs)
    ranked = _fit_neighbor_model(index, requests, edges).neighbors(requests, k)
    neighbors = materialize(ranked.drop("business_mean", "neighbor_mean"), "neighbors")
    corated = _compute_corated_weights(edges, neighbors).filter(
        "n_shared > 0 AND business <> neighbor"
    )
    counts = symmetrize_pairs(
        corated.selectExpr("business AS a", "neighbor AS b", "n_shared"),
        "business",
        "neighbor",
    )
    enriched = lookup(
        lookup(neighbors, counts, ["business", "neighbor"]),
        index.businesses,
        "business",
        like=neighbors,
    )
    result = index.with_ids(enriched, user_id="user", neighbor_id="neighbor")
    return result.select(
        "user_id",
        "business_id",
        "neighbor_rank",
        "neighbor_id",
        _n_corated(),
        "weight",
        "stars",
    )


def _prepare_scoring_inputs(
    ratings: DataFrame,
    pairs: DataFrame,
    edge_builder: Callable[[DataFrame, str, DataFrame], DataFrame] = covering_links,
    without: Sequence[str] = (),
) -> tuple[RatingIndex, Requests, DataFrame]:
    """Build the rating index, the requests, and the edges needed to compare the requested businesses."""
    index = RatingIndex.build(ratings)
    requests = Requests.of(pairs, index, without)
    return index, requests, edge_builder(index.cells, "business", requests.warm)


def _fit_neighbor_model(
    index: RatingIndex, requests: Requests, edges: DataFrame
) -> NeighborModel:
    requested = requests.warm.selectExpr(
        "business AS node", "user AS via", "user_degree AS via_degree"
    )
    return NeighborModel.fit(index, compute_requested_moments(edges, requested, 2))


def _top_neighbors_by_lookup(
    requests: DataFrame, cells: DataFrame, corated: DataFrame, k: int
) -> DataFrame:
    history = get_user_history(cells)
    key_sources = {"business": requests, "neighbor": history}
    return _select_top_neighbors(
        lookup(
            select_top_k_candidates(requests, history, corated, k),
            corated,
            list(key_sources),
            like=key_sources,
        ),
        k,
    )


def _select_top_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    weighted = candidates.select(
        *NODE_PAIR,
        "business_mean",
        "neighbor",
        "neighbor_mean",
        "stars",
        _similarity_weight(_mean_difference_weight()).alias("weight"),
    )
    return top_k(
        weighted,
        ["business", "user"],
        [round_float_noise("weight").desc(), "neighbor"],
        k,
        "neighbor_rank",
    )


def _compute_corated_weights(edges: DataFrame, business_pairs: DataFrame) -> DataFrame:
    pair_moments = compute_moments_for_pairs(
        edges, business_pairs.selectExpr("business AS a", "neighbor AS b")
    )
    return pair_moments.select(
        col("a").alias("business"),
        col("b").alias("neighbor"),
        "n_shared",
        corated_weight().alias("corated_weight"),
    )


def _mean_difference_weight(mean_col: str = "business_mean") -> Column:
    return rating_difference_weight(expr(f"{mean_col} - neighbor_mean"))


def _similarity_weight(by_means: Column) -> Column:
    # Self-similarity is 1, or 0 if the business has enough raters for a correlation but zero variance.
    self_weight = expr("if(business_degree < 3 OR business_varies, 1D, 0D)")
    pair_weight = coalesce("corated_weight", by_means)
    return when(expr("business = neighbor"), self_weight).otherwise(pair_weight)


def _n_corated() -> Column:
    return expr(
        "if(business = neighbor, business_degree, coalesce(n_shared, 0)) AS n_corated"
    )
