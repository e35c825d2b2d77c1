"""Load the catalog's input tables from a folder of Parquet files (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_if_there(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, None if nothing exists there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def version(spark: SparkSession, folder: str, name: str) -> tuple:
    """Changes whenever a file of the table is added, removed or rewritten."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    # only the list of files is read, not what they hold
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path", "length", "modificationTime")
    return tuple(files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def feature_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw collection elements: line_id, file_name, file_pos, feature_json."""
    return load(spark, folder, "feature_lines")


def feature_files(spark: SparkSession, folder: str) -> DataFrame:
    """Import manifest: file_name, import_id, file_order, exported_at, arrived_at."""
    return load(spark, folder, "feature_files")


def catalog_features(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "catalog_features")


def catalog_links(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "catalog_links")


def search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "search_requests")


def lookup_requests(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "lookup_requests")
