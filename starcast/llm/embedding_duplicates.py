"""Near-duplicate embedding detection: cluster vectors into cells with spherical k-means, then compare within cells."""

import math
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, ceil, col, count, expr, when

from starcast.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    slice_by_size,
    matrix_to_list_array,
)
from starcast.llm.components import (
    label_components,
    find_local_components,
    with_components,
)
from starcast.llm.frames import bounded_sample, digest128
from starcast.llm.tiles import compare_in_tiles
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize, release_tables

_IS_COMPARABLE = (
    "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x <> 0) "
    "AND forall(embedding, x -> abs(x) < double('inf'))"
)
_CELL_KEY = ("label_hash", "width", "cell")
_KMEANS_STEPS = 10
_MAX_TRIAL_PAIRS = 2000
_DOT_PRODUCTS_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Embedding deduplication settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Centroids are fitted on up to ``sample_rows`` distinct vectors. Each vector is then assigned to its
    ``n_probes`` nearest cells, so pairs that cross a cell boundary are still compared. More cells mean more
    boundaries, so probes are added until recall for pairs exactly at the threshold reaches ``min_recall``.
    Cells larger than ``tile_rows`` are split into tiles across tasks, and are still compared exhaustively.
    """

    threshold: float = 0.93
    n_probes: int = 3
    min_recall: float = 0.98
    sample_rows: int = 50_000
    tile_rows: int = 1000

    def __post_init__(self) -> None:
        if (
            not -1 <= self.threshold <= 1
            or min(self.n_probes, self.sample_rows, self.tile_rows) < 1
        ):
            raise ValueError("needs a threshold from -1 to 1 and positive counts")
        if not 0 <= self.min_recall <= 1:
            raise ValueError("needs a min_recall from 0 to 1")


def find_embedding_duplicates(
    vectors: DataFrame, settings: EmbeddingDedupSettings = EmbeddingDedupSettings()
) -> DataFrame:
    """Find near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Rows with the same ``label`` and ``embedding`` dimension are compared in double precision. There are
    no false positives, and a link is missed only if its vectors share no cell. ``component_id`` is the
    smallest id in the connected component, and that vector is the one kept. A row has no links if its
    id, label or vector is null, or if the vector is empty, all zeros, or contains a null or non-finite value.
    Duplicate rows count as separate vectors and link to each other, and rows with the same id share a
    component. Rows with a null id have no component and are kept. Other columns are ignored, and empty
    input produces empty output.

    Links are counted within each task, which returns a spanning forest rather than all matching pairs.
    """
    digest = when(expr(_IS_COMPARABLE), digest128("label", "embedding"))
    keyed = vectors.select(
        col("vec_id").cast("long"), "label", "embedding", digest.alias("digest")
    )
    grouped = keyed.filter("digest IS NOT NULL").groupBy("digest", "label", "embedding")
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("first"), count("*").alias("copies")),
        "vectors",
    )
    assigned = materialize(_assign_cells(distinct, settings), "placed-vectors")
    release_tables(distinct)

    matches = materialize(_compare_within_cells(assigned, settings), "vector-links")
    counts = assigned.selectExpr("digest", "first", "copies - 1 AS n_links").union(
        matches.drop("root")
    )
    totals = materialize(
        counts.groupBy("digest", "first").agg(F.sum("n_links").alias("n_links")),
        "link-counts",
    )
    members = materialize(keyed.select("vec_id", "digest"), "members")
    members = materialize(
        lookup(members, totals, "digest").drop("digest").fillna({"n_links": 0}),
        "members",
    )

    edges = (
        members.selectExpr("first AS a", "vec_id AS b")
        .union(matches.select("first", "root"))
        .filter("a <> b")
    )
    return with_components(
        members.select("vec_id", "n_links"), label_components(edges), "vec_id"
    )


def spherical_kmeans(unit_vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Fit unit-length centroids. ``unit_vectors`` must already be in random order."""
    centroids = unit_vectors[:n_cells].copy()
    for _ in range(_KMEANS_STEPS):
        sums = np.zeros_like(centroids)
        np.add.at(
            sums, find_nearest_cells(unit_vectors, centroids, 1)[:, 0], unit_vectors
        )
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, n_probes: int
) -> np.ndarray:
    cells = np.empty((len(unit_vectors), min(n_probes, len(centroids))), np.int32)
    for chunk in slice_by_size(
        np.full(len(unit_vectors), len(centroids)), _DOT_PRODUCTS_PER_BATCH
    ):
        similarities = unit_vectors[chunk] @ centroids.T
        for probe in range(cells.shape[1]):
            cells[chunk, probe] = nearest = similarities.argmax(axis=1)
            similarities[np.arange(len(similarities)), nearest] = -np.inf
    return cells


def estimate_n_probes(
    unit_vectors: np.ndarray, centroids: np.ndarray, settings: EmbeddingDedupSettings
) -> int:
    """Estimate the minimum number of probes needed to reach ``min_recall``, using held-out unit vectors.

    Each vector is paired with a copy rotated by the threshold angle towards another vector. A random direction
    would mostly point out of the data's subspace, cross few cell boundaries, and so overestimate recall.
    """
    others = np.roll(unit_vectors, 1, axis=0)
    orthogonal = _l2_normalize(
        others - (others * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    rotated = (
        settings.threshold * unit_vectors
        + math.sqrt(1 - settings.threshold**2) * orthogonal
    )
    for n_probes in range(settings.n_probes, len(centroids)):
        cells_a, cells_b = (
            find_nearest_cells(vectors, centroids, n_probes)
            for vectors in (unit_vectors, rotated)
        )
        if (cells_a[:, :, None] == cells_b[:, None, :]).any(
            axis=(1, 2)
        ).sum() >= settings.min_recall * len(unit_vectors):
            return n_probes
    return len(centroids)


def _assign_cells(distinct: DataFrame, settings: EmbeddingDedupSettings) -> DataFrame:
    """Add each vector's nearest ``cells``.

    Uses about sqrt(n) cells, where n is the size of the largest label, to balance assignment and comparison costs.
    """
    max_label_count = distinct.groupBy("label").count().agg(F.max("count")).first()[0]
    centroids, n_probes = np.ones((1, 1)), 1
    if max_label_count:
        sample = (
            bounded_sample(distinct, settings.sample_rows, "digest")
            .select("embedding")
            .toArrow()
        )
        sample_embeddings = sample["embedding"].combine_chunks()
        unit_vectors = _to_unit_vectors(
            sample_embeddings, width=int(np.median(sample_embeddings.value_lengths()))
        )
        held_out, training = np.split(
            unit_vectors, [min(len(unit_vectors) // 5, _MAX_TRIAL_PAIRS)]
        )
        centroids = spherical_kmeans(training, math.ceil(math.sqrt(max_label_count)))
        n_probes = estimate_n_probes(held_out, centroids, settings)

    @arrow_udf("array<int>")
    def nearest_cells_udf(embeddings: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            find_nearest_cells(
                _to_unit_vectors(embeddings, centroids.shape[1]), centroids, n_probes
            )
        )

    return distinct.withColumn("cells", nearest_cells_udf("embedding"))


def _to_unit_vectors(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or zero-pad the embeddings to ``width`` and return them as L2-normalized matrix rows."""
    values = embeddings.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    offsets = sizes_to_offsets(embeddings.value_lengths().to_numpy())
    if np.all(np.diff(offsets) == width):
        matrix = values.reshape(-1, width)
    else:
        rows = offsets_to_group_ids(offsets)
        columns = np.arange(len(values)) - offsets[rows]
        matrix = np.zeros((len(embeddings), width))
        matrix[rows[columns < width], columns[columns < width]] = values[
            columns < width
        ]
    # Scaling by a power of two is exact, and prevents overflow or underflow when squaring extreme values.
    return _l2_normalize(
        np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    )


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=matrix, where=norms > 0)


def _compare_within_cells(
    assigned: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    exploded = assigned.selectExpr(
        "* EXCEPT (label)",
        "xxhash64(label) AS label_hash",
        "size(embedding) AS width",
        "explode(cells) AS cell",
    )
    block_counts = exploded.groupBy(*_CELL_KEY).agg(
        ceil(count("*") / settings.tile_rows).alias("n_blocks")
    )
    joined = lookup(
        exploded,
        materialize(block_counts.filter("n_blocks > 1"), "crowded-cells"),
        _CELL_KEY,
    ).fillna({"n_blocks": 1})
    blocked = joined.selectExpr(
        "*", "n_blocks AS n_open_blocks", "pmod(xxhash64(digest), n_blocks) AS block"
    )
    compare = partial(_compare_tile, threshold=settings.threshold)
    return compare_in_tiles(
        blocked,
        _CELL_KEY,
        compare,
        "digest BINARY, first LONG, n_links LONG, root LONG",
    )


def _compare_tile(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray, threshold: float
) -> pa.RecordBatch:
    """Return the link count and local component root for each linked vector in this tile."""
    cell = tile["cell"][0].as_py()
    ids = tile["first"].to_numpy()
    copies = tile["copies"].to_numpy()
    unit_vectors = _to_unit_vectors(tile["embedding"], tile["width"][0].as_py())
    is_similar = unit_vectors[left] @ unit_vectors[right].T >= threshold
    rows, columns = np.nonzero(np.triu(is_similar, 1) if left is right else is_similar)
    a, b = left[rows], right[columns]

    # Count each pair only in its lowest-numbered shared cell to avoid double counting.
    probes = tile["cells"].flatten().to_numpy().reshape(len(tile), -1).T
    for cells_a, cells_b in product(probes, probes):
        is_new = (cells_a[a] != cells_b[b]) | (cells_a[a] >= cell)
        a, b = a[is_new], b[is_new]

    n_links = (
        np.bincount(a, copies[b], len(tile)) + np.bincount(b, copies[a], len(tile))
    ).astype(np.int64)
    roots = ids[find_local_components(len(tile), a, b)]
    result = pa.record_batch(
        {"digest": tile["digest"], "first": ids, "n_links": n_links, "root": roots}
    )
    return result.filter(n_links > 0)
