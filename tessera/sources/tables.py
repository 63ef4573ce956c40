"""Declared schemas of the raw tables and readers that apply them.

Reading with a declared schema means no inference pass over the files, a stable
result type, and only the referenced columns reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

FRAMES_TYPE = (
    "array<struct<target: struct<name: string>, annotationSets: array<struct<rank: int, "
    "score: double, frameElements: array<struct<name: string, spans: array<struct<"
    "start: int, end: int, text: string>>>>>>>>"
)

SCHEMAS: dict[str, str] = {
    "businesses": "business_id string, full_address string, categories string",
    "reviews": "review_id string, user_id string, business_id string, stars double",
    "graph_edges": "src string, dst string, weight bigint",
    "movie_ratings": "user_id int, item_id int, rating double, rated_at timestamp",
    "movies": "item_id bigint, title string, genres string",
    "item_vectors": "item_id bigint, features array<double>",
    "glass_samples": ("id bigint, ri double, na double, mg double, al double, si double, "
                      "k double, ca double, ba double, fe double, class_id int"),
    "training_texts": "doc_ref string, text string, source string, label double",
    "feed_items": ("site string, feed_url string, source_group string, lang string, pos int, "
                   "title string, url string, published string, fetched_at timestamp, "
                   "html string"),
    "story_files": "file_name string, content string",
    "frame_parses": f"file_name string, line_no int, frames {FRAMES_TYPE}",
    "stream_messages": ("topic string, kafka_partition int, kafka_offset bigint, "
                        "kafka_ts timestamp, value binary"),
    "feed_fetches": ("fetch_id bigint, site string, feed_url string, source_group string, lang string, "
                     "fetched_at timestamp, content string"),
    "news_log": "kafka_offset bigint, kafka_ts timestamp, value binary",
}

# A backlog is read in batches of about this size.
BATCH_BYTES = 16 << 30


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) under ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    A file stream watches a folder.  When the table is a single file, the stream
    watches its parent folder and keeps only that file name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(data_dir)
    return reader.parquet(path)
