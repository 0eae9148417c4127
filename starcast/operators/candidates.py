"""Candidate generation: select a request's possible nearest neighbours from the user's rating history.

By default the whole history is used. For a very active user with many requests, that would cross join
the requests with everything the user rated. But most businesses in a long history share fewer than two
raters with the target, so their weight depends only on how close their mean is to the target's.
Such a request needs only the target's co-rated businesses and the few closest in mean on either
side. The pruning is exact: it never drops a business that could be in the top ``k``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
)

from starcast.functions.packing import PackedEntryCodec
from starcast.operators.corating import HUB_DEGREE, is_join_skewed
from starcast.operators.ordering import OrderedGroups
from starcast.operators.skew import TILE_ROWS, join_grouped, lookup, tiled_join
from starcast.sources.scratch import materialize

# Two distinct means closer than this may give weights that tie at nine decimals.
_TIE_DISTANCE = 1e-8

# A request that needs more candidates than this on each side falls back to a tiled join with the full history.
_MAX_REACH = 100_000

# The dictionary of means is broadcast. With more distinct means than this, they are shuffled unencoded.
_MAX_CODED_MEANS = 1 << 19


def get_user_history(cells: DataFrame) -> DataFrame:
    return cells.selectExpr(
        "user", "business AS neighbor", "stars", "business_mean AS neighbor_mean"
    )


def join_full_histories(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to every business its user rated, including the requested one."""
    return tiled_join(requests, history, "user")


def join_histories_by_business(
    requests: DataFrame, cells: DataFrame, corated: DataFrame, n_partitions: int
) -> DataFrame:
    """Return :func:`join_full_histories` with each pair's ``corated_weight``, partitioned by requested business.

    Histories are shuffled as arrays and exploded afterwards, so they can be ranked without another shuffle.
    A user's requests and cells must agree on ``user_degree``, which sets the number of pages in the history.
    """
    codec = PackedEntryCodec(
        cells.selectExpr(PackedEntryCodec.narrowest("business")).first()[0]
    )
    n_pages = f"int(ceil(user_degree / {TILE_ROWS}))"
    mean_codes = _dictionary_encode_means(cells)
    encoded_cells = (
        cells.withColumnRenamed("business_mean", "mean")
        if mean_codes is None
        else cells.join(mean_codes, "business_mean")
    )
    paged_history = encoded_cells.selectExpr(
        f"pmod(hash(business), {n_pages}) AS page",
        "user",
        f"{codec.entry('business')} AS entry",
        "mean",
    )
    paged_requests = requests.selectExpr(
        "*", f"explode(sequence(0, {n_pages} - 1)) AS page"
    )
    history_agg = expr("collect_list(struct(entry, mean)) AS rated")
    request_histories = join_grouped(
        paged_requests, paged_history, ["user", "page"], history_agg
    ).selectExpr(*requests.columns, "rated.entry AS entries", "rated.mean AS means")
    weights = corated.selectExpr("business", "corated_weight", "neighbor AS partner")
    partitioned = weights.unionByName(
        request_histories, allowMissingColumns=True
    ).repartition(n_partitions, "business")
    exploded = partitioned.selectExpr(
        "*", "inline_outer(arrays_zip(entries, means)) AS (entry, mean)"
    ).selectExpr(
        *requests.columns,
        f"coalesce({codec.node('entry')}, partner) AS neighbor",
        f"{codec.stars('entry')} AS stars",
        "mean",
        "corated_weight",
    )
    # A join would shuffle again on both keys; a window reuses the partitioning by business.
    weight = F.max("corated_weight").over(Window.partitionBy("business", "neighbor"))
    weighted = exploded.withColumn("corated_weight", weight).filter("user IS NOT NULL")
    if mean_codes is None:
        return weighted.withColumnRenamed("mean", "neighbor_mean")
    return weighted.join(mean_codes.toDF("neighbor_mean", "mean"), "mean", "left").drop(
        "mean"
    )


def _dictionary_encode_means(cells: DataFrame) -> DataFrame | None:
    """Map each distinct ``business_mean`` to a two- or four-byte code, ``mean``; return None if there are too many.

    A mean is a ratio of small numbers, so there are far fewer distinct means than businesses.
    """
    means = materialize(cells.select("business_mean").distinct(), "means")
    if (n_means := means.count()) > _MAX_CODED_MEANS:
        return None
    code = (monotonically_increasing_id() - 2**15).cast(
        "smallint" if n_means <= 2**16 else "int"
    )
    return broadcast(
        materialize(means.coalesce(1).withColumn("mean", code), "mean-codes")
    )


def select_top_k_candidates(
    requests: DataFrame,
    history: DataFrame,
    corated: DataFrame,
    k: int,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Return a subset of :func:`join_full_histories` that contains the top ``k`` neighbours of every request.

    ``corated`` lists every ``business`` and ``neighbor`` whose weight is not determined by their means.
    """
    if not is_join_skewed(requests, "user_degree", hub_degree):
        return join_full_histories(requests, history)

    # Widen the range: co-rated businesses and the target itself may be among the closest means but don't count.
    corated_counts = corated.groupBy("business").agg(count("*").alias("n_corated"))
    requests_with_reach = lookup(requests, corated_counts, "business").selectExpr(
        *requests.columns, f"coalesce(n_corated, 0) + {k + 1} AS reach"
    )
    sized_requests = materialize(requests_with_reach, "reaches")
    is_prunable = expr(
        f"user_degree > greatest({hub_degree}, 3 * reach) AND reach <= {_MAX_REACH}"
    )
    prunable_requests = sized_requests.filter(is_prunable)
    other_requests = sized_requests.filter(~is_prunable)

    long_history = lookup(
        history, prunable_requests.select("user").distinct(), "user", "left_semi"
    )
    flagged_history = materialize(
        lookup(long_history, _find_near_tied_means(history), "neighbor_mean"),
        "long-histories",
    )
    corated_pairs = tiled_join(
        prunable_requests, corated.select("business", "neighbor"), "business"
    )
    candidate_sets = (
        lookup(
            corated_pairs,
            flagged_history,
            ["user", "neighbor"],
            "inner",
            like={"user": prunable_requests, "neighbor": corated},
        ),
        _join_nearest_means(
            prunable_requests, flagged_history.filter("crowded IS NULL")
        ),
        join_full_histories(prunable_requests, flagged_history.filter("crowded")),
    )
    columns = [*requests.columns, "neighbor", "stars", "neighbor_mean"]
    by_raters, by_mean, near_tied = (df.select(*columns) for df in candidate_sets)
    return (
        join_full_histories(other_requests, history)
        .select(*columns)
        .union(by_raters.union(by_mean).union(near_tied).distinct())
    )


def _find_near_tied_means(history: DataFrame) -> DataFrame:
    """Find means so close to another that ids may break the tie; these are never pruned."""
    bucket = f"floor(neighbor_mean / {_TIE_DISTANCE})"
    means = (
        history.select("neighbor_mean")
        .distinct()
        .selectExpr("*", f"explode(array({bucket}, {bucket} + 1)) AS slot")
    )
    shared_buckets = means.groupBy("slot").count().filter("count > 1")
    return (
        means.join(shared_buckets, "slot", "left_semi")
        .selectExpr("neighbor_mean", "true AS crowded")
        .distinct()
    )


def _join_nearest_means(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Join each request to the ``reach`` closest rated businesses on each side of its business's mean."""
    history_rows = history.selectExpr(
        "*", "neighbor_mean AS mean", "1 AS is_rated", "neighbor AS node"
    )
    request_rows = requests.selectExpr(
        "*", "business_mean AS mean", "0 AS is_rated", "business AS node"
    )
    both_directions = (
        history_rows.unionByName(request_rows, allowMissingColumns=True)
        .selectExpr("*", "explode(array(1, -1)) AS side")
        .selectExpr("*", "side * mean AS position")
    )
    ordered = OrderedGroups.of(
        both_directions, ["user", "side"], ["position", "is_rated", "node"]
    )
    ranked = materialize(ordered.running_totals(place=col("is_rated")), "mean-order")
    requested_ranks = ranked.filter("is_rated = 0").selectExpr(
        *requests.columns,
        "side",
        "explode(sequence(place + 1, place + reach)) AS place",
    )
    ranked_history = ranked.filter("is_rated = 1").select(
        "side", "place", *history.columns
    )
    return lookup(requested_ranks, ranked_history, ["user", "side", "place"], "inner")
