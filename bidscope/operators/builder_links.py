"""Which builder keys belong together: keys of one operator send the same blocks or share a name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidscope.operators.names import name_map
from bidscope.session import shared_dir


def _kept(df: DataFrame) -> DataFrame:
    """Compute a small table once: in the shared folder if the session has one, else in the cache."""
    return df.checkpoint() if shared_dir(df.sparkSession) else df.persist()


def _links(tagged: DataFrame) -> DataFrame:
    """Each key (builder_pubkey) linked to the smallest one with the same ``tag``, as distinct pairs (a, b)."""
    shared = tagged.groupBy("tag").agg(F.min("builder_pubkey").alias("a"), F.max("builder_pubkey").alias("z")).where("a < z")
    return tagged.join(shared, "tag").where("builder_pubkey > a").select("a", F.col("builder_pubkey").alias("b")).distinct()


def _smallest_reachable(links: DataFrame) -> DataFrame:
    """(builder_pubkey, operator_key) for every linked key; operator_key is the smallest key that links reach.

    Each round, every key takes the smallest label around it and then that
    label's own label, so labels travel further with every round.
    """
    both = _kept(links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    labels = both.select(F.col("a").alias("key"), F.col("a").alias("label")).distinct()
    while True:
        near = both.join(labels, F.col("b") == F.col("key")).groupBy("a").agg(F.min("label").alias("near"))
        moved = labels.join(near, F.col("key") == F.col("a")).select("key", "label", F.least("label", "near").alias("to"))
        onward = moved.select(F.col("key").alias("to"), F.col("to").alias("last"))
        moved = _kept(moved.join(onward, "to").select("key", "label", "last"))
        labels = moved.select("key", F.col("last").alias("label"))
        if moved.where("label <> last").isEmpty():
            return labels.select(F.col("key").alias("builder_pubkey"), F.col("label").alias("operator_key"))


def builder_operators(bids: DataFrame, names: DataFrame) -> DataFrame:
    """Every key of ``bids`` and ``names`` with its operator, the operator's number of keys and its name.

    Two keys are linked if bids hold one block with both, or if both have the
    same entity name; an operator is all that links connect. Its name is the
    smallest entity among its keys, null if none has a name. Blank names count
    as none.
    """
    entities = name_map(names).select("builder_pubkey", F.when(F.col("entity") != "", F.col("entity")).alias("entity"))
    sent = bids.where(F.col("builder_pubkey").isNotNull()).select("builder_pubkey", F.col("block_hash").alias("tag"))
    by_block = _links(sent.where(F.col("tag").isNotNull()).distinct())
    by_name = _links(entities.where(F.col("entity").isNotNull()).withColumnRenamed("entity", "tag"))
    found = _smallest_reachable(by_block.unionAll(by_name).distinct())
    keys = sent.select("builder_pubkey").distinct().unionAll(entities.select("builder_pubkey")).distinct()
    members = (
        keys.join(found, "builder_pubkey", "left").join(entities, "builder_pubkey", "left")
        .select("builder_pubkey", F.coalesce("operator_key", "builder_pubkey").alias("operator_key"), "entity")
    )
    operators = members.groupBy("operator_key").agg(
        F.countDistinct("builder_pubkey").alias("n_keys"), F.min("entity").alias("operator_name")
    )
    return members.select("builder_pubkey", "operator_key").distinct().join(operators, "operator_key").select(
        "builder_pubkey", "operator_key", "n_keys", "operator_name"
    )
