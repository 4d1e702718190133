"""Typed readers for the input tables.

Every table is read with an explicit schema, so no job pays for schema
inference and a drifted file fails loudly instead of changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

POINTS_SCHEMA = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)

POINT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

POINT_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("point_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("x", T.DoubleType()),
        T.StructField("y", T.DoubleType()),
        T.StructField("corrected_at", T.TimestampType()),
    ]
)

VECTORS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("features", T.ArrayType(T.DoubleType())),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

DATASETS_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("x_name", T.StringType()),
        T.StructField("y_name", T.StringType()),
        T.StructField("has_header", T.BooleanType()),
        T.StructField("feature_dims", T.IntegerType()),
        T.StructField("description", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

DETECTOR_PARAMS_SCHEMA = T.StructType(
    [
        T.StructField("param_id", T.LongType()),
        T.StructField("dataset_id", T.LongType()),
        T.StructField("method", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("target", T.IntegerType()),
        T.StructField("eps", T.DoubleType()),
        T.StructField("min_samples", T.IntegerType()),
        T.StructField("quantile", T.DoubleType()),
        T.StructField("aspect_cutoff", T.DoubleType()),
        T.StructField("wide_threshold", T.DoubleType()),
        T.StructField("default_threshold", T.DoubleType()),
        T.StructField("eps_by_ordinal", T.ArrayType(T.DoubleType())),
        T.StructField("random_state", T.LongType()),
    ]
)

EVENTS_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

EMBEDDINGS_SCHEMA = T.StructType(
    [
        T.StructField("vec_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("label", T.IntegerType()),
    ]
)

SCHEMAS = {
    "points": POINTS_SCHEMA,
    "point_lines": POINT_LINES_SCHEMA,
    "point_corrections": POINT_CORRECTIONS_SCHEMA,
    "vectors": VECTORS_SCHEMA,
    "datasets": DATASETS_SCHEMA,
    "detector_params": DETECTOR_PARAMS_SCHEMA,
    "events": EVENTS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table from ``base`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))
