"""Load the service's Parquet tables from a folder holding one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("collections", "index_adds", "qa_files", "article_xml", "topics", "embed_replies")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def index_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "index_adds")


def collections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "collections")


def qa_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qa_files")


def article_xml(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "article_xml")


def topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topics")


def embed_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "embed_replies")
