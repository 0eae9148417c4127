"""Ranking, row numbering and running totals within groups that may be too large for one task."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    desc,
    expr,
    lag,
    lit,
    max_by,
    spark_partition_id,
    struct,
)

from starcast.sources.scratch import materialize


def top_k(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {k}")


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each non-null key. Null fields are not filled from earlier records."""
    valid_df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in keys))
    return top_k(valid_df, keys, [desc(name) for name in order_by], 1, "_place").drop(
        "_place"
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows split into balanced range partitions by group and sort key.

    Window functions run within each partition. A group's carry-over from earlier partitions is computed
    separately and broadcast: at most one group spans each boundary, so there is at most one row per partition.
    The sort key must be unique within a group.
    """

    sliced: DataFrame
    group: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
    ) -> "OrderedGroups":
        partitioned = df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
        return cls(materialize(partitioned, "slices"), group_by, order_by)

    def with_previous(self, input_col: str, output_col: str) -> "OrderedGroups":
        """Add the one-row lag of ``input_col`` within each group. The input must not contain nulls."""
        last_value = max_by(input_col, struct(*self.order)).alias("_last")
        with_carryover = self._carried(
            [last_value], {"_before": lag("_last").over(self._across_slices)}
        )
        previous = coalesce(lag(input_col).over(self._within_slice), "_before")
        return replace(
            self, sliced=with_carryover.withColumn(output_col, previous).drop("_before")
        )

    def running_totals(self, **columns: Column) -> DataFrame:
        """Add an inclusive running total per group for each keyword argument. Inputs must not contain nulls."""
        preceding_window = self._across_slices.rowsBetween(
            Window.unboundedPreceding, -1
        )
        running_window = self._within_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        offsets = {
            f"_before_{name}": F.sum(f"_sum_{name}").over(preceding_window)
            for name in columns
        }
        with_offsets = self._carried(
            [F.sum(column).alias(f"_sum_{name}") for name, column in columns.items()],
            offsets,
        )
        totals = {
            name: F.sum(column).over(running_window)
            + expr(f"coalesce(_before_{name}, 0)")
            for name, column in columns.items()
        }
        return with_offsets.withColumns(totals).drop("_slice", *offsets)

    @property
    def _within_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.group, "_slice").orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(*self.group).orderBy("_slice")

    def _carried(
        self, agg_exprs: list[Column], carryover_cols: dict[str, Column]
    ) -> DataFrame:
        keys = [*self.group, "_slice"]
        per_partition = (
            self.sliced.groupBy(*keys)
            .agg(*agg_exprs)
            .withColumns(carryover_cols)
            .select(*keys, *carryover_cols)
        )
        carryover = per_partition.filter(
            " OR ".join(f"{name} IS NOT NULL" for name in carryover_cols)
        )
        return self.sliced.join(broadcast(carryover), keys, "left")


def add_row_number(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers within each group, starting at 1."""
    return OrderedGroups.of(df, group_by, order_by).running_totals(
        **{output_col: lit(1)}
    )
