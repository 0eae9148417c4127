"""Top-N business recommendations and their evaluation metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from starcast.functions.profiles import normalize_city
from starcast.functions.stars import LIKED_STARS, round_float_noise, is_valid_review
from starcast.operators.evaluation import aggregate_to_rows
from starcast.operators.features import get_latest_profiles
from starcast.operators.index import RatingIndex
from starcast.operators.ordering import top_k
from starcast.operators.partner_lists import BUSY_DEGREE
from starcast.operators.ratings import (
    PAIR_KEY,
    compute_global_mean,
    filter_valid_ratings,
)
from starcast.operators.similarity import closest_peers
from starcast.operators.skew import (
    join_grouped,
    lookup,
    ensure_parallelism,
    estimate_partition_count,
)
from starcast.sources.scratch import materialize

DEFAULT_TOP_N = 10


def top_n_recommendations(
    index: RatingIndex,
    business_profiles: DataFrame,
    n: int = DEFAULT_TOP_N,
    peers: DataFrame | None = None,
) -> DataFrame:
    """Recommend the ``n`` businesses most similar to those each user rated, excluding rated and closed ones.

    Each rated business adds similarity weight times the user's stars to the scores of its ten :func:`closest_peers`.
    """
    recommendations = recommend_nodes(index, business_profiles, n, peers).drop(
        "user_degree"
    )
    # Resolve the user id last so each user's rows stay contiguous and compress better when written or shuffled.
    with_ids = index.with_ids(recommendations, business_id="peer", user_id="user")
    return with_ids.select("user_id", "list_rank", "business_id", "score", "n_sources")


def recommend_nodes(
    index: RatingIndex,
    business_profiles: DataFrame,
    n: int = DEFAULT_TOP_N,
    peers: DataFrame | None = None,
) -> DataFrame:
    """Return :func:`top_n_recommendations` keyed by the node ids ``user`` and ``peer``, with ``user_degree``."""
    closed_ids = (
        get_latest_profiles(business_profiles, "business_id")
        .filter("is_open = 0")
        .select("business_id")
    )
    closed_nodes = index.businesses.join(
        closed_ids, "business_id", "left_semi"
    ).selectExpr("business AS peer")
    nearest_peers = materialize(
        closest_peers(index, peers=peers).select("business", "peer", "weight"), "peers"
    )
    peer_lists = _build_peer_lists(
        lookup(nearest_peers, closed_nodes, "peer", "left_anti")
    )

    def join_peer_lists(cells: DataFrame) -> DataFrame:
        user_ratings = cells.select("user", "user_degree", "business", "stars")
        return lookup(
            ensure_parallelism(user_ratings), peer_lists, "business", like=index.cells
        )

    # Shuffle candidates as arrays, then score and rank each user in one task. High-degree users are too large for that.
    is_high_degree = col("user_degree") > BUSY_DEGREE
    n_cells, n_high_degree_cells = index.cells.select(
        count("*"), count_if(is_high_degree)
    ).first()
    n_partitions = estimate_partition_count(
        peer_lists.sparkSession, n_cells * DEFAULT_TOP_N
    )
    top_n = _select_top_candidates(
        join_peer_lists(index.cells.filter(~is_high_degree)).repartition(
            n_partitions, "user"
        ),
        n,
    )
    if n_high_degree_cells:
        top_n = top_n.union(
            _select_top_candidates(
                join_peer_lists(index.cells.filter(is_high_degree)), n
            )
        )
    return top_n


def _build_peer_lists(nearest_peers: DataFrame) -> DataFrame:
    """Collect ``peers`` and ``weights`` arrays per business, downcasting peer ids to 32-bit ints if they fit."""
    grouped = nearest_peers.groupBy("business").agg(
        expr("collect_list(struct(peer, weight)) AS closest")
    )
    peer_lists = materialize(
        grouped.selectExpr(
            "business", "closest.peer AS peers", "closest.weight AS weights"
        ),
        "peers",
    )
    fits_int32 = peer_lists.filter(f"array_max(peers) >= {2**31}").isEmpty()
    return (
        peer_lists.withColumn("peers", col("peers").cast("array<int>"))
        if fits_int32
        else peer_lists
    )


def _select_top_candidates(ratings_with_peers: DataFrame, n: int) -> DataFrame:
    # Emit each rated business with a null weight so the same aggregation can exclude it, avoiding an anti-join.
    ids_sql = "concat(coalesce(peers, array()), array(business))"
    candidates = ratings_with_peers.selectExpr(
        "user",
        "user_degree",
        "stars",
        f"inline(arrays_zip({ids_sql}, coalesce(weights, array()))) AS (peer, weight)",
    )
    scored = candidates.groupBy("user", "peer").agg(
        expr("sum(weight * stars) AS score"),
        expr("count(weight) AS n_sources"),
        expr("count(*) AS n_ballots"),
        expr("max(user_degree) AS user_degree"),
    )
    return top_k(
        scored.filter("n_sources = n_ballots"),
        ["user"],
        [round_float_noise("score").desc(), "peer"],
        n,
        "list_rank",
    )


def city_top_businesses(
    ratings: DataFrame,
    business_profiles: DataFrame,
    n: int = DEFAULT_TOP_N,
    damping: float = 5,
) -> DataFrame:
    """Return the top ``n`` businesses per city for cold-start users, excluding closed ones.

    The score is a Bayesian average with ``damping`` pseudo-ratings at the global mean, so one rating cannot dominate.
    """
    cities = (
        get_latest_profiles(business_profiles, "business_id")
        .filter("is_open IS DISTINCT FROM 0")
        .select("business_id", normalize_city().alias("city"))
        .filter("city <> ''")
    )
    score = (F.sum("stars") + damping * compute_global_mean(ratings)) / (
        count("*") + damping
    )
    scores = (
        filter_valid_ratings(ratings)
        .groupBy("business_id")
        .agg(count("*").alias("n_ratings"), score.alias("score"))
    )
    order_by = [round_float_noise("score").desc(), "business_id"]
    top_n = top_k(
        scores.join(cities, "business_id"), ["city"], order_by, n, "list_rank"
    )
    return top_n.select("city", "list_rank", "business_id", "n_ratings", "score")


def hit_rate(
    recommendations: DataFrame,
    ratings: DataFrame,
    feed: DataFrame,
    cutoffs: tuple[int, ...] = (1, 5, 10),
) -> DataFrame:
    """Compute hit rate and recall at each cutoff against the previously unrated businesses users liked in the feed."""
    recommendations = materialize(
        recommendations.select(*PAIR_KEY, "list_rank"), "lists", compact=True
    )
    liked = (
        feed.filter(is_valid_review() & (col("stars") >= LIKED_STARS))
        .select(*PAIR_KEY)
        .distinct()
    )
    newly_liked = liked.join(
        filter_valid_ratings(ratings).select(*PAIR_KEY).distinct(),
        list(PAIR_KEY),
        "left_anti",
    )
    hit_counts = (
        expr(f"count_if(list_rank <= {cutoff}) AS hits_{cutoff}") for cutoff in cutoffs
    )
    entries_agg = expr("collect_list(struct(business_id, list_rank)) AS entries")
    liked_ranks = join_grouped(
        newly_liked, recommendations, ["user_id"], entries_agg, "left", like=feed
    ).selectExpr(
        "user_id",
        "explode_outer(filter(entries, entry -> entry.business_id = business_id).list_rank) AS list_rank",
    )
    user_hits = liked_ranks.groupBy("user_id").agg(
        count("*").alias("n_liked"), *hit_counts
    )
    business_ranks = recommendations.groupBy("business_id").agg(
        F.min("list_rank").alias("best_rank")
    )

    metrics = {
        cutoff: [
            expr("count(n_liked) AS n_users"),
            expr(f"coalesce(sum(hits_{cutoff}), 0) AS n_hits"),
            expr(f"avg(sign(hits_{cutoff})) AS hit_rate"),
            expr(f"avg(hits_{cutoff} / n_liked) AS recall"),
            expr(f"count_if(best_rank <= {cutoff}) AS n_businesses"),
        ]
        for cutoff in cutoffs
    }
    return aggregate_to_rows(
        user_hits.unionByName(business_ranks, allowMissingColumns=True),
        "cutoff",
        metrics,
    )
