"""Ranking within groups that may be far too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from paraloom.operators.joins import LookupTable
from paraloom.runtime import materialize


def top_n_per_group(
    df: DataFrame, group_cols: list[str], order_by: list[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_col``.

    Spark also applies the window group limit before the shuffle, so each task writes at most ``n`` rows per group.
    That optimization only applies to small limits; larger ones fall back to ``number_rows``.
    """
    if n > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = number_rows(df, group_cols, order_by, rank_col).filter(
            col(rank_col) <= n
        )
        return ranked.withColumn(rank_col, col(rank_col).cast("int"))
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def number_rows(
    df: DataFrame,
    group_cols: list[str],
    order_by: list[Column],
    output_col: str,
    start: int = 1,
    ties: Sequence[Column] = (),
) -> DataFrame:
    """Assign consecutive row numbers within each group, sorted by ``order_by``. Group columns must not be null.

    A window would sort a whole group in one task. Instead, range partitioning spreads large groups across tasks,
    and only per-partition row counts are combined to compute offsets. The sorted rows are checkpointed first, so
    recomputation after an executor failure cannot move a row that has already been counted.

    ``ties`` holds tie-breakers for ``order_by``. Put columns with large values there, since range boundaries are
    chosen from a collected sample of the other sort keys.
    """
    range_keys = [*group_cols, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*range_keys)
        .sortWithinPartitions(*range_keys, *ties)
        .withColumns(
            {"_part": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )
    partition_stats = sorted_df.groupBy("_part", *group_cols).agg(
        F.min("_row").alias("_first"), count("*").alias("_length")
    )
    preceding_rows = F.sum("_length").over(
        Window.partitionBy(*group_cols).orderBy("_part")
    ) - col("_length")
    offsets = partition_stats.select(
        "_part", *group_cols, (start + preceding_rows - col("_first")).alias("_offset")
    )
    joined = LookupTable.measured(offsets).attach_to(sorted_df, ["_part", *group_cols])
    return joined.select(*df.columns, (col("_row") + col("_offset")).alias(output_col))


def first_by(order_by: list[Column], *columns: str) -> Column:
    """Return an aggregate that selects a struct of ``columns`` from the first row by ``order_by``."""
    return min_by(struct(*columns), struct(*order_by))
