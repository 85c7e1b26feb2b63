"""Writing the stored tables.

Appends go through Spark's file commit protocol: task output stays in a
hidden staging area until the job commits, so a failed or retried run leaves
no partial rows in the table. Tables that grow with the slots are written
partitioned by ``slot_bucket`` and sorted by slot within each file, which
keeps slot-range reads cheap at any size.

A replay of a slot range replaces only its buckets; Spark keeps the old files
until the new ones are complete. A rewrite of a whole table that it also reads
(deduplication) first writes the new contents to a staging path under the cluster's
shared checkpoint folder, then overwrites the target from that copy. The
staging copy is made by the same call and removed after the overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S
from bidscope.session import scratch_path
from bidscope.sources.tables import BUCKET, SLOTS_PER_BUCKET, bucket_of, conform, table_path

# Tables partitioned by slot bucket when written by this package.
BUCKETED = {S.BUILDER_BIDS, S.BEST_BIDS, S.UNIQUE_BIDS, S.PENDING_BEST}

# Gathered by the hour when rows are added: a day of these is more than one task can sort in memory.
HOURLY = {S.BUILDER_BIDS}
SLOTS_PER_HOUR = 300

# Rewritten as a whole by an aggregation that has just dealt out the rows. Gathering them by
# bucket would move them all once more; sorted files let slot-range reads skip pages as well.
SORTED = {S.DISTINCT_BIDS}

# A relay's answer can be many megabytes long. By default Parquet looks at the size of
# what it buffers only after a hundred rows or more; for these tables it looks at each row.
# Small row groups also bound what a reader decodes at once.
LARGE_ROWS = {S.RELAY_RESPONSES, S.BACKFILLED}
LARGE_ROW_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.block.size": str(16 << 20),
}


def _prepared(df: DataFrame, name: str, gathered: bool = False, whole_days: bool = False) -> DataFrame:
    out = conform(df, name)
    if name in SORTED:
        out = out.sortWithinPartitions("slot")
    if name in BUCKETED:
        out = out.withColumn(BUCKET, bucket_of("slot"))
        if gathered:
            return out.sortWithinPartitions(BUCKET, "slot")
        # Gathered by bucket or hour, the number of files follows the data and not tasks
        # times buckets. Adaptive execution splits large ones over several tasks, but
        # keeps together what one task has read of each.
        if name in HOURLY and not whole_days:
            hour = F.floor(F.col("slot") / SLOTS_PER_HOUR)
            out = out.withColumn("hour", hour).hint("rebalance", "hour").drop("hour")
        else:
            out = out.hint("rebalance", BUCKET)
        # Slot-ordered row groups let the Parquet reader skip inside a bucket.
        out = out.sortWithinPartitions(BUCKET, "slot")
    return out


def _writer(df: DataFrame, name: str, mode: str):
    w = df.write.mode(mode)
    if name in LARGE_ROWS:
        w = w.options(**LARGE_ROW_OPTIONS)
    if name in BUCKETED:
        w = w.partitionBy(BUCKET)
    return w


def append(df: DataFrame, root: str, name: str, gathered: bool = False) -> None:
    """Append ``df`` to table ``name`` under ``root``, creating it if absent.

    ``gathered`` says that the rows of ``df`` have just been dealt out; they are written where they lie.
    """
    _writer(_prepared(df, name, gathered), name, "append").parquet(table_path(root, name))


def overwrite(df: DataFrame, root: str, name: str) -> None:
    """Replace table ``name`` with ``df``; ``df`` must not read that table."""
    _writer(_prepared(df, name), name, "overwrite").parquet(table_path(root, name))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a staging path this package created earlier in the same call."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def staged_overwrite(spark: SparkSession, df: DataFrame, root: str, name: str) -> None:
    """Replace table ``name`` with ``df`` even when ``df`` reads that table."""
    stage = scratch_path(spark, f"stage-{name}")
    _prepared(df, name).write.mode("overwrite").parquet(stage)
    staged = spark.read.parquet(stage)
    if BUCKET in staged.columns:
        staged = staged.drop(BUCKET)
    overwrite(staged, root, name)
    remove_own_path(spark, stage)


def staged_replace_buckets(
    spark: SparkSession, df: DataFrame, root: str, name: str
) -> None:
    """Overwrite only the slot buckets present in ``df`` (dynamic partition overwrite).

    ``df`` must hold the complete new contents of every bucket it touches, and
    may read them: Spark stages the new files and takes the old ones away only
    when all are complete. Whole days are gathered, so that each lies in few files.
    """
    writer = _writer(_prepared(df, name, whole_days=True), name, "overwrite")
    writer.option("partitionOverwriteMode", "dynamic").parquet(table_path(root, name))


def slot_buckets_between(first_slot: int, last_slot: int):
    """Bucket numbers covering an inclusive slot range."""
    return first_slot // SLOTS_PER_BUCKET, last_slot // SLOTS_PER_BUCKET


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _write_lines(fs, jvm, path: str, lines: list[str]) -> None:
    out = fs.create(jvm.org.apache.hadoop.fs.Path(path), True)
    try:
        out.write(bytearray("\n".join(lines).encode("utf-8")))
    finally:
        out.close()


def _read_lines(fs, jvm, path: str) -> list[str] | None:
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            if line:
                lines.append(line)
            line = reader.readLine()
        return lines
    finally:
        stream.close()


def stage_rows(spark: SparkSession, df: DataFrame, name: str, stage: str) -> None:
    """Write ``df`` as files of table ``name`` to ``stage``, unless an earlier run has finished that."""
    jvm, _, fs = _fs(spark, stage)
    if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{stage}/_SUCCESS")):
        return
    _writer(_prepared(df, name), name, "overwrite").parquet(stage)


def append_once(spark: SparkSession, df: DataFrame, root: str, name: str, stage: str, tag: str) -> list[str]:
    """Append ``df`` to table ``name`` at most once for a given ``stage`` folder.

    The rows are written to ``stage`` first; a stage that already finished
    (has ``_SUCCESS``) is reused as it is. The list of target files (the
    staged files' names prefixed with ``tag``) is recorded in the stage, then
    each staged file is moved into the table; a target that already exists is
    skipped. Calling this again for the same stage (a re-run of the same
    micro-batch) therefore adds nothing twice. Returns the target files.
    """
    jvm, stage_path, fs = _fs(spark, stage)
    manifest = f"{stage}/_published"
    targets = _read_lines(fs, jvm, manifest)
    if targets is None:
        stage_rows(spark, df, name, stage)
        target_root = table_path(root, name)
        base_len = len(stage_path.toUri().getPath().rstrip("/")) + 1
        pairs = []
        files = fs.listFiles(stage_path, True)
        while files.hasNext():
            src = files.next().getPath()
            if src.getName().startswith(("_", ".")):
                continue
            parent, _, base = src.toUri().getPath()[base_len:].rpartition("/")
            folder = f"{target_root}/{parent}" if parent else target_root
            pairs.append((src.toString(), f"{folder}/{tag}-{base}"))
        _write_lines(fs, jvm, manifest, [f"{a}\t{b}" for a, b in pairs])
        targets = [f"{a}\t{b}" for a, b in pairs]
    out = []
    for line in targets:
        src, dst = line.split("\t")
        src_path, dst_path = jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)
        if not fs.exists(dst_path) and fs.exists(src_path):
            fs.mkdirs(dst_path.getParent())
            fs.rename(src_path, dst_path)
        out.append(dst)
    return sorted(out)


def published(spark: SparkSession, stage: str) -> list[str]:
    """Target files recorded by :func:`append_once` for ``stage`` (empty if none)."""
    jvm, _, fs = _fs(spark, stage)
    lines = _read_lines(fs, jvm, f"{stage}/_published") or []
    return sorted(line.split("\t")[1] for line in lines)
