"""Distribute the pairwise comparisons of a skewed bucket across multiple tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from paraloom.runtime import shuffle_partitions

TILE_KEYS = ["bucket", "low_stripe", "high_stripe"]


def partition_into_tiles(
    members: DataFrame, stripe_rows: int, *sort_columns: str
) -> DataFrame:
    """Partition rows into tiles and sort each partition by ``TILE_KEYS`` and ``sort_columns``.

    ``members`` must have ``bucket``, ``bucket_size`` and ``node`` columns. Each bucket is hashed into stripes of about
    ``stripe_rows`` nodes; a null size means a single stripe. Each pair of stripes forms a tile, including a stripe
    paired with itself. Any two nodes in a bucket are therefore co-located in the tile for their stripes, and no tile
    contains more than two stripes.
    """
    num_stripes = ceil(coalesce("bucket_size", lit(1)) / stripe_rows).cast("int")
    return (
        members.withColumn("stripe", pmod(F.hash("node"), num_stripes))
        .withColumn("partner", explode(sequence(lit(0), num_stripes - 1)))
        .withColumns(
            {
                "low_stripe": least("stripe", "partner"),
                "high_stripe": greatest("stripe", "partner"),
            }
        )
        .drop("partner", "bucket_size")
        .repartition(shuffle_partitions(members.sparkSession), *TILE_KEYS)
        .sortWithinPartitions(*TILE_KEYS, *sort_columns)
    )
