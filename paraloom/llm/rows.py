"""Helpers for passing input rows through an operator, supporting arbitrary column names and non-unique ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id, struct, xxhash64

from paraloom.runtime import require_columns, new_scratch_path


def quoted_col(name: str) -> Column:
    """Reference a column by its exact name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_struct(df: DataFrame, without: str | None = None) -> Column:
    """Pack the input columns into a ``carried`` struct to avoid name collisions with working columns."""
    fields = [
        quoted_col(name).alias(f"c{index}")
        for index, name in enumerate(df.columns)
        if name != without
    ]
    return struct(*fields).alias("carried")


def restore_columns(
    working_df: DataFrame, original_df: DataFrame, results: dict[str, Column]
) -> DataFrame:
    """Unpack the columns of ``original_df`` from ``carried`` and add ``results``, replacing same-named columns."""
    pending = {name.lower(): result.alias(name) for name, result in results.items()}
    columns = [
        pending.pop(name.lower(), col(f"carried.c{index}").alias(name))
        for index, name in enumerate(original_df.columns)
    ]
    return working_df.select(*columns, *pending.values())


def build_keyed_texts(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Return ``key``, ``text`` and ``carried``, where ``key`` is used to join results back to their input rows.

    The join key combines the ``id`` with a ``digest`` of the text, so rows with null or duplicate ids neither match
    each other's results nor skew a single task.
    """
    require_columns(documents, [id_column, text_column], "documents")
    text = quoted_col(text_column).cast("string")
    key = struct(quoted_col(id_column).alias("id"), xxhash64(text).alias("digest"))
    return documents.select(
        key.alias("key"),
        text.alias("text"),
        passthrough_struct(documents, without=text_column),
    )


def join_results_by_key(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Left join the output of ``build_keyed_texts`` to at most one result row per key, without sorting the texts.

    The results are rebalanced first. Otherwise Spark cannot split a partition skewed by many duplicates of one row.
    """
    return texts.join(results.hint("rebalance").hint("shuffle_hash"), "key", "left")


def materialize_with_row_ids(df: DataFrame, **working_columns: Column) -> DataFrame:
    """Materialize ``carried`` and ``working_columns`` with a unique ``row`` id, so the id is stable across reads.

    Rows are written to Parquet in shared scratch space, so scanning the working columns does not read the payload.
    """
    columns = [column.alias(name) for name, column in working_columns.items()]
    with_row_ids = df.select(
        monotonically_increasing_id().alias("row"), *columns, passthrough_struct(df)
    )
    scratch_path = new_scratch_path(df.sparkSession)
    with_row_ids.write.parquet(scratch_path)
    return df.sparkSession.read.schema(with_row_ids.schema).parquet(scratch_path)
