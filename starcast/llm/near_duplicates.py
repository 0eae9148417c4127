"""Near-duplicate detection using MinHash LSH candidates, odd sketch filtering and exact Jaccard verification.

Duplicate groups are never expanded into all their pairs. Identical shingle sets are deduplicated first.
Each document is then compared with just one other, the representative of one of its buckets, which
connects almost every group. The remainder is resolved exactly, in tiles that return spanning forests:
sketches cluster the documents that share a bucket and may still match, and only the texts in
those clusters are shuffled for exact comparison.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, expr, lit

from starcast.llm.components import label_components, with_components
from starcast.llm.frames import (
    with_arrow_columns,
    filter_by_ids,
    unnest_columns,
    nest_columns,
)
from starcast.llm.odd_sketch import (
    SKETCH_SCHEMA,
    MinHashSettings,
    reach_threshold,
    sketch_texts,
    spanning_links,
)
from starcast.llm.tiles import compare_in_tiles
from starcast.operators.ordering import top_k
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize


def find_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    The full text is split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size forms a single shingle; a null or blank text has no shingles and matches nothing.
    ``component_id`` is the smallest id in the connected component, and that document is kept. Rows
    that share an id are treated as one document, which matches if any of its texts does. A row with a null id
    matches nothing, has no component and is kept. Other columns are ignored. Empty input gives an empty result.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = with_arrow_columns(
        docs, partial(sketch_texts, settings=settings), SKETCH_SCHEMA, "text"
    ).drop("text")
    sketches = materialize(sketches, "sketches")
    unique_sketches, duplicate_edges = _deduplicate_shingle_sets(
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    )

    bucket_members = _find_candidate_buckets(unique_sketches)
    candidate_ids = materialize(bucket_members.select("doc_id").distinct(), "involved")
    unique_sketches = materialize(
        filter_by_ids(
            unique_sketches.select("doc_id", "n_shingles", "sketch"), candidate_ids
        ),
        "involved-sets",
    )
    texts = materialize(
        filter_by_ids(docs.filter("text IS NOT NULL"), candidate_ids).distinct(),
        "involved-texts",
    )

    components = label_components(
        duplicate_edges.union(
            _verify_candidate_pairs(
                _pair_with_bucket_representatives(
                    bucket_members, unique_sketches, settings
                ),
                texts,
                settings,
            )
        )
    )
    candidate_edges = _find_cross_component_edges(
        bucket_members.drop("first"), components, unique_sketches, settings
    )
    if not candidate_edges.isEmpty():
        clusters = label_components(candidate_edges).toDF("doc_id", "bucket")
        verified_edges = _find_cross_component_edges(
            clusters, components, unique_sketches.join(texts, "doc_id"), settings
        )
        components = label_components(components.toDF("a", "b").union(verified_edges))
    return with_components(
        sketches.select("doc_id", "n_shingles"), components, "doc_id"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, with all their original columns.

    If several rows share an id, only the one whose text sorts first is kept. All rows with a null id are kept.
    """
    dedup_results = (
        find_near_duplicates(docs, settings)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicates = materialize(
        dedup_results.filter("NOT kept OR count > 1"), "duplicates"
    )
    unique_docs = filter_by_ids(
        nest_columns(docs, doc_id=col("doc_id")),
        duplicates.select("doc_id"),
        "left_anti",
    )
    repeated_ids = duplicates.filter("kept").select("doc_id")
    if repeated_ids.isEmpty():
        return unnest_columns(unique_docs)
    repeated_docs = filter_by_ids(
        nest_columns(docs, doc_id=col("doc_id")), repeated_ids
    )
    sort_keys = [col("row.text").asc_nulls_last(), col("row").cast("string")]
    return unnest_columns(unique_docs).union(
        unnest_columns(top_k(repeated_docs, ["doc_id"], sort_keys, 1, "place"))
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document for each distinct shingle set, and the edges from it to its duplicates."""
    unique_sketches = materialize(
        top_k(sketches, ["digest"], ["doc_id"], 1, "place").drop("place"), "sets"
    )
    edges = lookup(
        sketches.selectExpr("digest", "doc_id AS b"),
        unique_sketches.selectExpr("digest", "doc_id AS a"),
        "digest",
    )
    return unique_sketches, materialize(
        edges.filter("a <> b").select("a", "b"), "copies"
    )


def _find_candidate_buckets(sketches: DataFrame) -> DataFrame:
    """Return ``bucket``, ``doc_id`` and ``first`` (the bucket's lowest id) for buckets with multiple documents."""
    bucket_members = sketches.select(explode("buckets").alias("bucket"), "doc_id")
    id_ranges = bucket_members.groupBy("bucket").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
    )
    candidate_buckets = materialize(
        id_ranges.filter("first < last").drop("last"), "buckets"
    )
    return materialize(
        lookup(bucket_members, candidate_buckets, "bucket", "inner"), "members"
    )


def _pair_with_bucket_representatives(
    bucket_members: DataFrame, sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Pair each document with its nearest bucket representative by sketch similarity, if it meets the cutoff."""
    pairs = materialize(
        bucket_members.filter("first < doc_id")
        .selectExpr("first AS a", "doc_id AS b")
        .distinct(),
        "pairs",
    )
    similarity = settings.estimated_similarity(
        settings.odd_bits("sketch_a", "sketch_b")
    ).alias("estimate")
    scored_pairs = _join_pair_attributes(
        pairs, sketches.select("doc_id", "sketch")
    ).select("a", "b", similarity)
    candidates = scored_pairs.filter(
        col("estimate") >= settings.estimated_similarity(lit(settings.max_odd_bits))
    )
    return materialize(
        top_k(candidates, ["b"], [desc("estimate"), "a"], 1, "place").select("a", "b"),
        "candidates",
    )


def _verify_candidate_pairs(
    pairs: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    check_similarity = partial(reach_threshold, settings=settings)
    checked_pairs = with_arrow_columns(
        _join_pair_attributes(pairs, texts),
        check_similarity,
        "similar BOOLEAN",
        "text_a",
        "text_b",
    )
    return materialize(checked_pairs.filter("similar").select("a", "b"), "links")


def _find_cross_component_edges(
    bucket_members: DataFrame,
    components: DataFrame,
    sketches: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Return edges connecting similar documents that share a ``bucket`` but are in different components.

    The largest component in each bucket gets its own blocks, which are never compared with each other.
    """
    labelled_members = materialize(
        with_components(bucket_members, components, "doc_id").drop("kept"), "placed"
    )
    bucket_stats = (
        labelled_members.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            expr("max_by(component_id, struct(count, component_id)) AS largest"),
            expr(
                f"ceil((sum(count) - max(count)) / {settings.tile_rows}) AS n_open_blocks"
            ),
            expr(f"ceil(max(count) / {settings.tile_rows}) AS n_settled_blocks"),
        )
    )
    multi_component_buckets = materialize(
        bucket_stats.filter("n_open_blocks > 0"), "mixed-buckets"
    )
    block_assignments = lookup(
        labelled_members, multi_component_buckets, "bucket", "inner"
    ).selectExpr(
        *labelled_members.columns,
        "n_open_blocks",
        "n_open_blocks + n_settled_blocks AS n_blocks",
        "if(component_id = largest, n_open_blocks + pmod(xxhash64(doc_id), n_settled_blocks), "
        "pmod(xxhash64(doc_id), n_open_blocks)) AS block",
    )
    compare_tile = partial(spanning_links, settings=settings)
    edges = compare_in_tiles(
        block_assignments.join(sketches, "doc_id"),
        ["bucket"],
        compare_tile,
        "a LONG, b LONG",
    )
    return materialize(edges.distinct(), "links")


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join an (id, value) table to both sides of each pair, adding ``<name>_a`` and ``<name>_b``."""
    joined, (_, name) = pairs, attributes.columns
    for side in "ba":
        joined = lookup(
            joined, attributes.toDF(side, f"{name}_{side}"), side, "inner", like=pairs
        )
    return joined
