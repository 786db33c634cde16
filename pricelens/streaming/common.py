"""Helpers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.sources.tables import located, table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a parquet table as a stream with the table's declared schema."""
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    file_system, place = located(spark, path)
    if file_system.getFileStatus(place).isDirectory():
        return reader.load(path)
    # A single-file table: watch its folder for files of that name.
    folder, _, file_name = path.rpartition("/")
    return reader.option("pathGlobFilter", file_name).load(folder)


def run_to_completion(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")

