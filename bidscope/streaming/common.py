"""Helpers shared by the streaming jobs.

The jobs use ``foreachBatch`` sinks that write several tables per
micro-batch. Structured Streaming may re-run the last micro-batch after a
restart, so each sink records a marker per committed batch id next to the
query checkpoint and skips batches it already committed; writes that are
idempotent by nature (maxima, anti-joined inserts) need no marker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def batch_done(spark: SparkSession, checkpoint: str, batch_id: int) -> bool:
    hpath, fs = _fs(spark, f"{checkpoint.rstrip('/')}/sink_commits/{batch_id}")
    return bool(fs.exists(hpath))


def mark_batch(spark: SparkSession, checkpoint: str, batch_id: int) -> None:
    hpath, fs = _fs(spark, f"{checkpoint.rstrip('/')}/sink_commits/{batch_id}")
    fs.create(hpath, True).close()


def read_text(spark: SparkSession, path: str) -> str | None:
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        return reader.readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    hpath, fs = _fs(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def file_stream(spark: SparkSession, path: str, schema, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream over ``path`` in arrival order, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(path)


def run(writer, available_now: bool = True):
    """Start a stream writer; with ``available_now`` process what exists and stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()
