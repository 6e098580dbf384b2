"""Split a corpus into shards that preserve its source distribution, using proportional stratified interleaving.

Rows are ranked within each source by a seeded hash. Sorting by rank divided by source size spreads every source
evenly across one global ordering, so any contiguous range, including each shard and each shard prefix, has the
overall distribution. Both rankings use range-partitioned sorts on the keys only, so a large source spans many tasks.
Only native DataFrame operations are used.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, lit, pmod, struct, xxhash64

from paraloom.llm.rows import quoted_col, restore_columns, materialize_with_row_ids
from paraloom.operators.joins import LookupTable
from paraloom.operators.ranking import number_rows
from paraloom.runtime import require_columns


def assign_shards(
    rows: DataFrame,
    shards: int,
    seed: int = 0,
    *,
    id_column: str = "doc_id",
    source_column: str = "source"
) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within that shard, both numbered consecutively from 0.

    Existing columns with these names are replaced. Shard row counts differ by at most one, and the result depends
    only on the seed and the input ids and sources. Null is treated as a separate source. Rows with null or duplicate
    ids each get a slot, in unspecified order. If there are fewer rows than shards, some shards are empty. The
    assignment does not read the text.
    """
    if shards < 1:
        raise ValueError("shards must be positive")
    require_columns(rows, [id_column, source_column], "rows")
    materialized = materialize_with_row_ids(
        rows,
        id=quoted_col(id_column),
        source=struct(quoted_col(source_column).alias("name")),
    )
    keys = materialized.select(
        "row", "id", "source", xxhash64(lit(seed), "id").alias("draw")
    )
    source_sizes = LookupTable.measured(
        keys.groupBy("source").agg(count("*").alias("size"))
    )
    total_rows = source_sizes.frame.agg(F.sum("size")).first()[0] or 1

    ranked = number_rows(
        keys, ["source"], [col("draw"), col("id"), col("row")], "rank", start=0
    )
    # Give each source its own offset. Otherwise all small sources would cluster in the middle shard.
    source_offset = pmod(xxhash64(lit(seed), "source"), lit(2**32)) / 2**32
    fractional_ranks = source_sizes.attach_to(ranked, "source").select(
        "row", "source", ((col("rank") + source_offset) / col("size")).alias("fraction")
    )
    interleaved = number_rows(
        fractional_ranks, [], [col("fraction"), col("source")], "position", start=0
    )

    shard = _integer_divide(col("position") * shards, total_rows)
    first_position = _integer_divide(shard * total_rows + shards - 1, shards)
    with_positions = materialized.join(
        interleaved.select("row", "position").hint("shuffle_hash"), "row"
    )
    return restore_columns(
        with_positions,
        rows,
        {"shard": shard.cast("int"), "slot": col("position") - first_position},
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write ``assign_shards`` output to a new directory, partitioned as ``shard=N/``. File names sort in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(output_dir)
