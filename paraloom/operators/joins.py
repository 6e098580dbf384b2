"""Size-aware joins: broadcast a side only when it is known to be small enough, and otherwise salt hot keys."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from paraloom.runtime import (
    broadcast_limit,
    materialize,
    materialize_with_metrics,
    shuffle_partitions,
)

_FIELD_BYTES = 8
_HOT_KEY_SAMPLE_FRACTION = 0.01
_FILTER_BITS = 4
_MIN_FILTER_WORDS = 4096


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return (
            sum(_value_bytes(value[field.name], field.dataType) for field in data_type)
            + _FIELD_BYTES
        )
    if isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0).cast("long"),
            lambda acc, item: acc + _value_bytes(item, data_type.elementType),
        )
    elif isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value).cast("long")
    else:
        return lit(_FIELD_BYTES)
    return coalesce(payload_bytes, lit(0)) + 2 * _FIELD_BYTES


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression for the total uncompressed size of ``df`` in bytes."""
    return F.sum(
        sum(_value_bytes(col(field.name), field.dataType) for field in df.schema)
        + _FIELD_BYTES
    )


@dataclass(frozen=True)
class LookupTable:
    """The smaller side of a join, with its measured size or a guaranteed upper bound."""

    frame: DataFrame
    size_bytes: int

    @classmethod
    def measured(cls, df: DataFrame) -> LookupTable:
        """Materialize ``df`` and measure its size in the same pass."""
        materialized_df, metrics = materialize_with_metrics(df, size=total_bytes(df))
        return cls(materialized_df, metrics["size"])

    @classmethod
    def bounded(cls, df: DataFrame, max_rows: int) -> LookupTable:
        """Wrap a DataFrame that has only fixed-width columns and at most ``max_rows`` rows."""
        return cls(df, max_rows * (len(df.columns) + 1) * _FIELD_BYTES)

    def derive(self, df: DataFrame) -> LookupTable:
        """Wrap a subset of this table's rows. ``df`` must not repeat rows and may add only fixed-width columns."""
        width_ratio = max(1.0, len(df.columns) / len(self.frame.columns))
        return LookupTable(df, int(self.size_bytes * width_ratio))

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    def attach_to(
        self, df: DataFrame, on: str | list[str], how: str = "inner"
    ) -> DataFrame:
        """Run ``df.join(self.frame, on, how)`` as a broadcast or salted join. Supports inner, left, semi and anti."""
        keys = [on] if isinstance(on, str) else on
        if self.is_small:
            return df.join(broadcast(self.frame), keys, how)
        return salted_join(df, self.frame, keys, how)

    def attach_to_unique(
        self, df: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Join like ``attach_to`` when the join key is unique in ``df``, so no salting is needed."""
        return df.join(
            broadcast(self.frame) if self.is_small else self.frame.hint("merge"),
            key,
            how,
        )

    def remove_from_unique(self, df: DataFrame, key: str) -> DataFrame:
        """Anti-join ``df`` on its unique key against this table, without shuffling most of its rows.

        If there are too many keys to broadcast, build a size-bounded Bloom filter, stored as a table of 64-bit words,
        and join only the rows that might match.
        """
        if self.is_small:
            return self.attach_to_unique(df, key, "left_anti")
        word_count = max(
            _MIN_FILTER_WORDS, broadcast_limit(df.sparkSession) // (3 * _FIELD_BYTES)
        )
        word_index = pmod(xxhash64(key), word_count).alias("_word")
        bits = (
            call_function("shiftleft", lit(1).cast("long"), F.hash(key, lit(n)))
            for n in range(_FILTER_BITS)
        )
        key_mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
        bloom_filter = materialize(
            self.frame.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
        )
        probed_df = df.select("*", word_index).join(
            broadcast(bloom_filter), "_word", "left"
        )
        might_match = key_mask.bitwiseAND(col("_bits")).eqNullSafe(key_mask)
        false_positives = self.attach_to_unique(
            probed_df.filter(might_match).select(df.columns), key, "left_anti"
        )
        return (
            probed_df.filter(~might_match)
            .select(df.columns)
            .unionByName(false_positives)
        )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` in proportion to its row count, to mitigate skew.

    Key frequencies come from ``key_counts`` (the join keys and their ``count``) or else from a sample; all rows are
    joined either way. With P shuffle partitions, fewer than P keys can exceed 1/P of the rows, which bounds the
    broadcast list of hot keys. Salts depend only on row values, so a retried task sends each row to the same partition.
    """
    num_partitions = shuffle_partitions(df.sparkSession)
    key_hash = xxhash64(*keys)
    if key_counts is None:
        key_counts = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    counts, metrics = materialize_with_metrics(
        key_counts.select(key_hash.alias("_key"), "count"), rows=F.sum("count")
    )
    num_salts = ceil(col("count") * num_partitions / max(1, metrics["rows"]))
    hot_keys = broadcast(
        counts.select("_key", num_salts.alias("_salts")).filter(col("_salts") > 1)
    )

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = (
            side_df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )
        return with_salt_counts.select(*side_df.columns, salt.alias("_salt"))

    lookup_df = lookup_df.withColumns(
        {key: col(key).cast(df.schema[key].dataType.simpleString()) for key in keys}
    )
    row_salt = pmod(xxhash64(*df.columns), col("_salts"))
    all_salts = explode(sequence(lit(0), col("_salts") - 1))
    return (
        add_salt(df, row_salt)
        .join(add_salt(lookup_df, all_salts).hint("merge"), [*keys, "_salt"], how)
        .drop("_salt")
    )
