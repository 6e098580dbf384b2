"""Spark ML interoperability: feature vectors for its estimators, and LDA models in its storage format.

Spark ML's classes expose a model's topics as a single matrix. Its saved models consist of Parquet and JSON files,
so this module reads and writes them directly on the executors, which avoids a limit on model size.
"""

import json
import time
from typing import Any, NamedTuple

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    floor,
    from_json,
    lit,
    posexplode,
    struct,
    to_json,
    transform,
    unwrap_udt,
)
from pyspark.sql.types import StructType

from paraloom.functions.arrays import collect_in_order, elementwise_sum
from paraloom.runtime import create_small_dataframe
from paraloom.sources.folders import exists
from paraloom.sources.sinks import write_table, write_text_lines


def as_ml_vectors(vectors: DataFrame, feature_count: int) -> DataFrame:
    """Convert ``(label, terms, raw_features, features)`` with term indices to ``(label, rawFeatures, features)``."""

    def to_sparse_vector(values_column: str) -> Column:
        # Round-trip the vector's SQL representation through JSON to avoid a Python UDF.
        vector = struct(
            lit(0).alias("type"),
            lit(feature_count).alias("size"),
            col("terms").alias("indices"),
            col(values_column).alias("values"),
        ).alias("vector")
        return from_json(
            to_json(struct(vector)), StructType().add("vector", VectorUDT())
        )["vector"]

    return vectors.select(
        "label",
        to_sparse_vector("raw_features").alias("rawFeatures"),
        to_sparse_vector("features").alias("features"),
    )


def with_ml_bucket(words: DataFrame, bucket_count: int) -> DataFrame:
    """Add ``ml_bucket``, the bucket that Spark ML's ``HashingTF`` assigns to each ``word``."""
    hashing_tf = HashingTF(
        inputCol="_words", outputCol="_vector", numFeatures=bucket_count
    )
    bucket = unwrap_udt("_vector")["indices"][0].cast("long").alias("ml_bucket")
    return hashing_tf.transform(words.withColumn("_words", array("word"))).select(
        *words.columns, bucket
    )


class SavedLda(NamedTuple):
    """LDA model parameters. ``weights`` holds ``(term, weights)`` for each feature index with a nonzero weight."""

    weights: DataFrame
    feature_count: int
    topic_count: int
    paragraph_prior: list[float]
    word_prior: float


def is_model_folder(spark: SparkSession, path: str) -> bool:
    return exists(spark, f"{path}/metadata")


def _read_metadata(spark: SparkSession, path: str) -> dict[str, Any]:
    return json.loads(spark.read.text(f"{path}/metadata").first()[0])


def _write_metadata(spark: SparkSession, path: str, metadata: dict[str, Any]) -> None:
    write_text_lines(
        spark.range(1, numPartitions=1), lit(json.dumps(metadata)), f"{path}/metadata"
    )


def read_lda(spark: SparkSession, path: str) -> SavedLda:
    """Read a saved ``DistributedLDAModel`` or ``LocalLDAModel``."""
    class_name = _read_metadata(spark, path)["class"].rpartition(".")[2]
    readers = {"DistributedLDAModel": _read_distributed, "LocalLDAModel": _read_local}
    if class_name not in readers:
        raise ValueError(f"the model at {path} is a {class_name}, not a topic model")
    lda = readers[class_name](spark, path)
    return lda._replace(weights=lda.weights.filter(array_max("weights") > 0))


def _read_distributed(spark: SparkSession, path: str) -> SavedLda:
    """Read a ``DistributedLDAModel``, stored as a graph in which feature n has vertex ID -1 - n."""
    metadata = _read_metadata(spark, f"{path}/oldModel")
    vertices = spark.read.parquet(f"{path}/oldModel/data/topicCounts").filter(
        col("id") < 0
    )
    weights = vertices.select(
        (-1 - col("id")).alias("term"), vector_to_array("topicWeights").alias("weights")
    )
    return SavedLda(
        weights,
        *(
            metadata[name]
            for name in ("vocabSize", "k", "docConcentration", "topicConcentration")
        ),
    )


def _read_local(spark: SparkSession, path: str) -> SavedLda:
    """Read a ``LocalLDAModel``, stored as a single row with a dense features-by-topics matrix."""
    model_df = spark.read.parquet(f"{path}/data").withColumn(
        "matrix", unwrap_udt("topicsMatrix")
    )
    priors = (vector_to_array("docConcentration"), "topicConcentration")
    feature_count, topic_count, is_row_major, *priors = model_df.select(
        "matrix.numRows", "matrix.numCols", "matrix.isTransposed", *priors
    ).first()
    flat_index = col("at").cast("long")
    term = (
        floor(flat_index / topic_count) if is_row_major else flat_index % feature_count
    )
    cells = model_df.select(posexplode("matrix.values").alias("at", "weight"))
    weights = cells.groupBy(term.alias("term")).agg(
        collect_in_order(col("weight"), flat_index).alias("weights")
    )
    return SavedLda(weights, feature_count, topic_count, *priors)


def write_lda(lda: SavedLda, path: str) -> None:
    """Save a model in the format read by ``DistributedLDAModel.load``, without training documents."""
    spark = lda.weights.sparkSession
    graph_path = f"{path}/oldModel"
    vertices = lda.weights.select(
        (-1 - col("term")).alias("id"), array_to_vector("weights").alias("topicWeights")
    )
    sums = transform(
        elementwise_sum("weights", lda.topic_count),
        lambda total: coalesce(total, lit(0.0)),
    )
    totals = lda.weights.agg(array_to_vector(sums).alias("globalTopicTotals"))
    for name, table in (("topicCounts", vertices), ("globalTopicTotals", totals)):
        write_table(
            MLUtils.convertVectorColumnsFromML(table), f"{graph_path}/data/{name}"
        )
    write_table(
        create_small_dataframe(
            spark, [], "srcId bigint, dstId bigint, tokenCounts double"
        ),
        f"{graph_path}/data/tokenCounts",
    )

    params = {
        "k": lda.topic_count,
        "docConcentration": lda.paragraph_prior,
        "topicConcentration": lda.word_prior,
    }
    graph_metadata = {
        "class": "org.apache.spark.mllib.clustering.DistributedLDAModel",
        "version": "1.0",
        "vocabSize": lda.feature_count,
        "iterationTimes": [],
        "gammaShape": 100.0,
    }
    metadata = {
        "class": "org.apache.spark.ml.clustering.DistributedLDAModel",
        "timestamp": time.time_ns() // 1_000_000,
        "sparkVersion": spark.version,
        "uid": "lda_paraloom",
        "paramMap": params | {"optimizer": "em"},
        "defaultParamMap": {},
    }
    _write_metadata(spark, graph_path, graph_metadata | params)
    _write_metadata(spark, path, metadata)
