"""Reading the stored tables.

A folder of tables holds each table as ``<root>/<name>.parquet``: either a
single Parquet file or a directory written by Spark. Tables this package
writes that grow with the slots (``builder_bids``, ``best_bids``) are
partitioned by ``slot_bucket = floor(slot / 7200)`` (one day of slots), so a
slot-range read prunes whole directories and pushes the slot bounds into the
Parquet scan for row-group skipping.

Every read applies the table's fixed schema (:mod:`bidscope.schemas`):
columns are selected and cast to it, so downstream code never depends on
how a writer typed a file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidscope import schemas as S

BUCKET = "slot_bucket"
SLOTS_PER_BUCKET = 7200


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def bucket_of(slot: Column | str) -> Column:
    s = F.col(slot) if isinstance(slot, str) else slot
    return F.floor(s / F.lit(SLOTS_PER_BUCKET)).cast("long")


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast ``df`` to the fixed schema of table ``name``."""
    schema = S.SCHEMAS[name]
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    first_slot: int | None = None,
    last_slot: int | None = None,
) -> DataFrame:
    """Read table ``name`` from ``root`` with its fixed schema.

    ``first_slot``/``last_slot`` (inclusive, either optional) restrict the
    read to a slot range; on a bucketed table the range also prunes bucket
    directories.
    """
    raw = spark.read.parquet(table_path(root, name))
    cond = None
    if first_slot is not None:
        cond = F.col("slot") >= F.lit(first_slot)
        if BUCKET in raw.columns:
            cond = cond & (F.col(BUCKET) >= F.lit(first_slot // SLOTS_PER_BUCKET))
    if last_slot is not None:
        upper = F.col("slot") <= F.lit(last_slot)
        if BUCKET in raw.columns:
            upper = upper & (F.col(BUCKET) <= F.lit(last_slot // SLOTS_PER_BUCKET))
        cond = upper if cond is None else cond & upper
    if cond is not None:
        raw = raw.where(cond)
    return conform(raw, name)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def bucket_numbers(spark: SparkSession, root: str, name: str) -> list[int] | None:
    """Slot buckets present in a bucketed table, from its directory listing.

    Returns None when the table is not bucketed. Only directory names are
    listed; no data file is opened.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return None
    found, bucketed = [], False
    prefix = f"{BUCKET}="
    for status in fs.listStatus(hpath):
        entry = status.getPath().getName()
        if status.isDirectory() and entry.startswith(prefix):
            bucketed = True
            value = entry[len(prefix):]
            if value.lstrip("-").isdigit():
                found.append(int(value))
    return sorted(found) if bucketed else None


def slot_bounds(spark: SparkSession, root: str, name: str) -> tuple[int | None, int | None]:
    """Smallest and largest non-null slot of a stored table.

    On a bucketed table only the first and the last bucket are scanned (the
    extremes lie there by construction); otherwise the slot column is
    aggregated over the whole table. Absent or empty tables give (None, None).
    """
    if not table_exists(spark, root, name):
        return None, None
    buckets = bucket_numbers(spark, root, name)
    raw = spark.read.parquet(table_path(root, name))
    if buckets is not None:
        if not buckets:
            return None, None
        lo, hi = buckets[0], buckets[-1]
        raw = raw.where(F.col(BUCKET).isin(lo, hi))
    row = raw.agg(F.min("slot").alias("lo"), F.max("slot").alias("hi")).first()
    return row["lo"], row["hi"]


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], S.SCHEMAS[name])


def read_or_empty(spark: SparkSession, root: str, name: str, **kw) -> DataFrame:
    if table_exists(spark, root, name):
        return read_table(spark, root, name, **kw)
    return empty_table(spark, name)


class Tables:
    """The stored tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.root, name)

    def read(self, name: str, **kw) -> DataFrame:
        return read_table(self.spark, self.root, name, **kw)

    def read_or_empty(self, name: str, **kw) -> DataFrame:
        return read_or_empty(self.spark, self.root, name, **kw)

    def slot_bounds(self, name: str) -> tuple[int | None, int | None]:
        return slot_bounds(self.spark, self.root, name)

    def files(self, name: str) -> set[str]:
        """Data files of a table (a driver-side listing, as any read does)."""
        if not self.exists(name):
            return set()
        return set(self.spark.read.parquet(self.path(name)).inputFiles())

    def relays(self) -> DataFrame:
        return self.read(S.RELAYS)

    def responses(self) -> DataFrame:
        return self.read(S.RELAY_RESPONSES)

    def bids(self, **kw) -> DataFrame:
        return self.read_or_empty(S.BUILDER_BIDS, **kw)

    def registry(self) -> DataFrame:
        return self.read_or_empty(S.REGISTRY)

    def best_bids(self, **kw) -> DataFrame:
        return self.read_or_empty(S.BEST_BIDS, **kw)

    def delivered(self) -> DataFrame:
        return self.read(S.DELIVERED)

    def names(self) -> DataFrame:
        return self.read(S.BUILDER_NAMES)
