"""Temperature-based source mixing, implemented entirely with DataFrame operations.

A source with a share ``p`` of all tokens gets a weight proportional to ``p ** exponent``. An exponent of 1
preserves the original distribution, and 0 makes it uniform.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    pmod,
    regexp_count,
    sequence,
    xxhash64,
)

from starcast.llm.frames import unnest_columns, digest128, nest_columns
from starcast.operators.ordering import OrderedGroups
from starcast.operators.skew import lookup
from starcast.sources.scratch import materialize

_HALVINGS_PER_PASS = 8
_BISECTION_PASSES = 3
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixingSettings:
    """Settings for sampling ``budget_share`` times the corpus's tokens, in blocks of about ``block_tokens``.

    The source distribution is flattened until its entropy reaches ``target_entropy`` times the maximum,
    subject to no source being read more than ``max_epochs`` times. With a target of 1, only the
    epoch limit applies.
    """

    target_entropy: float = 0.95
    max_epochs: float = 4.0
    budget_share: float = 0.8
    block_tokens: int = 200_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.target_entropy <= 1
            or not 0 < self.budget_share <= self.max_epochs
            or self.block_tokens < 1
        ):
            raise ValueError(
                "needs 0 <= target_entropy <= 1, 0 < budget_share <= max_epochs and block_tokens >= 1"
            )


def mix_sources(
    docs: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Build the training mix, emitting a row of ``docs`` each time it is sampled.

    Adds ``n_tokens`` (the whitespace-delimited token count), the source's ``weight``, a zero-based ``epoch``
    and a ``position`` in (0, 1]. When sorted by position, every range of the mix contains the sources in
    proportion to their weights. Each source's documents are hashed into blocks, and each epoch reads a
    new permutation of them until the source's token budget is reached, to within half a document.

    A null source is treated as its own source. Null and blank texts have no tokens and are never sampled. Rows
    with the same ``source``, ``doc_id`` and ``text`` are sampled together. The result depends on the seed, but
    not on row order or partitioning. Empty input gives an empty result.
    """
    source_key = coalesce(concat(lit("="), col("source").cast("string")), lit(""))
    unit_key = digest128(source_key, "doc_id", "text")
    n_tokens = regexp_count("text", lit(r"\S+"))
    token_counts = materialize(
        docs.select(
            source_key.alias("source"), unit_key.alias("unit"), n_tokens.alias("n")
        ),
        "tokens",
    )
    units = token_counts.filter("n > 0").groupBy("source", "unit")
    units = materialize(
        units.agg(F.max("n").cast("long").alias("n_tokens"), F.sum("n").alias("size")),
        "units",
    )

    sources = materialize(
        units.groupBy("source").agg(F.sum("size").alias("tokens")), "sources"
    )
    samples = materialize(
        _sample_to_budget(units, compute_source_weights(sources, settings), settings),
        "draws",
    )
    sampled_docs = lookup(
        nest_columns(docs, unit=unit_key), samples, "unit", "inner", like=token_counts
    )
    return unnest_columns(sampled_docs, "n_tokens", "weight", "epoch", "position")


def compute_source_weights(
    sources: DataFrame, settings: MixingSettings = MixingSettings()
) -> DataFrame:
    """Add ``exponent``, ``weight`` and a token ``budget`` to each source. ``tokens`` must be positive."""
    n_sources, total_tokens = sources.agg(
        count("*"), coalesce(F.sum("tokens"), lit(1))
    ).first()
    shares = sources.withColumn("share", col("tokens") / total_tokens)
    exponent = _bisect_exponent(shares, n_sources, settings) if n_sources > 1 else 1.0
    raw_weight = F.pow("share", exponent)
    weight = raw_weight / (shares.agg(F.sum(raw_weight)).first()[0] or 1)
    budget = F.round(weight * (settings.budget_share * total_tokens)).cast("long")
    return shares.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def _bisect_exponent(
    shares: DataFrame, n_sources: int, settings: MixingSettings
) -> float:
    """Find the smallest exponent at which the mix exceeds neither the target entropy nor the epoch limit.

    Entropy and the maximum epoch count both decrease as the exponent increases. Each pass over the sources
    evaluates all midpoints of several bisection steps at once.
    """
    max_entropy = settings.target_entropy * math.log(n_sources) + _ROUNDING_TOLERANCE
    entropy = expr("ln(sum(raised)) - sum(raised * ln(raised)) / sum(raised)")
    epochs = settings.budget_share * expr("max(raised / share) / sum(raised)")
    exceeds_limits = (entropy > max_entropy) | (
        epochs > settings.max_epochs + _ROUNDING_TOLERANCE
    )

    n_points = 2**_HALVINGS_PER_PASS
    low, step = 0.0, 1.0
    for _ in range(_BISECTION_PASSES):
        step /= n_points
        grid = shares.select(
            "share", explode(sequence(lit(0), lit(n_points - 1))).alias("point")
        )
        candidates = grid.withColumn(
            "raised", F.pow("share", low + step * col("point"))
        ).groupBy("point")
        last_infeasible = (
            candidates.agg(exceeds_limits.alias("too_flat"))
            .filter("too_flat")
            .agg(F.max("point"))
            .first()[0]
        )
        if last_infeasible is None:
            return low
        low += last_infeasible * step
    return low + step


def _sample_to_budget(
    units: DataFrame, sources: DataFrame, settings: MixingSettings
) -> DataFrame:
    """Sample units from each source up to its token budget.

    Running totals are computed over range-partitioned blocks, so no task has to sort an entire source.
    """
    seed = lit(settings.seed)
    block = pmod(xxhash64(seed, "unit"), ceil(col("tokens") / settings.block_tokens))
    units = materialize(
        lookup(units, sources, "source", "inner").withColumn("block", block),
        "blocked-units",
    )

    blocks = (
        units.filter("budget > 0")
        .groupBy("source", "block", "tokens", "budget")
        .agg(F.sum("size").alias("size"))
    )
    schedule = blocks.select(
        "source",
        "block",
        "size",
        expr("explode(sequence(0, (budget - 1) DIV tokens)) AS epoch"),
    )
    schedule = schedule.withColumn("turn", xxhash64(seed, "source", "epoch", "block"))
    schedule = OrderedGroups.of(
        schedule, ["source"], ["epoch", "turn", "block"]
    ).running_totals(spent=col("size"))
    schedule = schedule.selectExpr(
        "source", "block", "int(epoch) AS epoch", "spent - size AS spent_before"
    )

    block_window = Window.partitionBy("source", "block", "epoch").orderBy(
        xxhash64(seed, "epoch", "unit"), "unit"
    )
    midpoint = col("spent_before") + F.sum("size").over(block_window) - col("size") / 2
    candidates = units.join(schedule, ["source", "block"]).filter(
        "spent_before < budget"
    )
    samples = candidates.select(
        "unit",
        "n_tokens",
        "weight",
        "epoch",
        (midpoint / col("budget")).alias("position"),
    )
    return samples.filter("position <= 1")
