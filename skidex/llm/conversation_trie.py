"""The tree of beginnings that conversations share.

A node stands for all conversations that begin with the same turns.  Each conversation is laid out in
blocks of a few turn-id columns, and one ROLLUP over these columns counts the nodes of all depths.
Long conversations go on in further blocks.  A later block is keyed by the node that ends the block
before it, named by a hash of all turns up to there, so all blocks are rolled up together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skidex.llm.running import with_running
from skidex.llm.tables import stored

WIDTH = 8
KEY = ["key_a", "key_b"]
NO_IDS = hashlib.sha256(b"").hexdigest()


def paths(turns: DataFrame) -> DataFrame:
    """Every turn with its depth, ids, the characters before it, and the keys of its node and the parent.

    A node's key combines a hash of each turn and its depth, 128 bits in all.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    slim = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("id_a"),
        F.xxhash64(F.lit(1), role, text).alias("id_b"), F.char_length(text).cast("long").alias("chars"))
    placed = with_running(slim, "conv_id", ["turn", "id_a", "id_b"], "depth").drop("turn")
    hashed = placed.select("*", F.xxhash64("id_a", "depth").alias("own_a"), F.xxhash64("id_b", "depth").alias("own_b"))
    summed = with_running(hashed.select("*", F.col("own_a").alias("key_a"), F.col("own_b").alias("key_b"), F.col("chars").alias("upto")),
                          "conv_id", ["depth"], "_n", sums=("upto",), xors=("key_a", "key_b"))
    return stored(summed.select(
        "conv_id", "depth", "id_a", "id_b", "upto", (F.col("upto") - F.col("chars")).alias("before"), *KEY,
        F.col("key_a").bitwiseXOR(F.col("own_a")).alias("parent_a"), F.col("key_b").bitwiseXOR(F.col("own_b")).alias("parent_b")), "trie-paths")


def blocks(path: DataFrame) -> DataFrame:
    """One row per conversation and ``WIDTH`` turns: the turns' ids in columns t1, t2, ... and the node before them."""
    column = F.pmod(F.col("depth") - 1, F.lit(WIDTH))
    pick = [F.max(F.when(column == i, F.col(c))).alias(f"{c}{i + 1}") for i in range(WIDTH) for c in ("id_a", "id_b")]
    wide = path.groupBy("conv_id", F.expr(f"(depth - 1) div {WIDTH}").alias("block")).agg(
        *pick, *[F.max(F.when(column == 0, F.col(c))).alias(c) for c in ("parent_a", "parent_b")])
    ids = [F.when(F.col(f"id_a{i}").isNotNull(), F.struct(F.col(f"id_a{i}").alias("a"), F.col(f"id_b{i}").alias("b"))).alias(f"t{i}")
           for i in range(1, WIDTH + 1)]
    return wide.select("conv_id", "block", "parent_a", "parent_b", *ids)


def rolled_up(wide: DataFrame, totals: str) -> DataFrame:
    """(conv_id, depth, totals) of every node; conv_id is the smallest of its conversations."""
    columns = ", ".join(f"t{i}" for i in range(1, WIDTH + 1))
    found = wide.sparkSession.sql(
        f"""SELECT block, {WIDTH} - bit_count(grouping_id()) AS level, array({columns}) AS turns, min(conv_id) AS conv_id, {totals}
        FROM {{wide}} GROUP BY block, parent_a, parent_b, ROLLUP ({columns})""", wide=wide)
    # a block's own top is a node of the block before, and a conversation that has ended reaches no deeper node
    real = F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get("turns", F.col("level") - 1).isNotNull())
    return found.where(real).withColumn("depth", F.col("block") * WIDTH + F.col("level")).drop("block", "level", "turns")


def id_digests(ends: DataFrame) -> DataFrame:
    """(key, ends_sha256): SHA-256 of the ascending, comma-joined conv_ids behind each key.

    Ids are joined to chunks where they lie, and a key's chunks are hashed one after the other, so
    memory doesn't grow with a key's number of ids.
    """
    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = []
            for a, b, conv in zip(*[c.to_pylist() for c in batch.columns]):
                if not rows or rows[-1][:2] != [a, b]:
                    rows.append([a, b, conv, []])
                rows[-1][3].append(str(conv))
            yield pa.RecordBatch.from_pylist([{"key_a": a, "key_b": b, "first": first, "ids": ",".join(ids)} for a, b, first, ids in rows],
                                             pa.schema([("key_a", pa.int64()), ("key_b", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("key_a", pa.int64()), ("key_b", pa.int64()), ("ends_sha256", pa.string())])
        last, state = None, None
        for batch in batches:
            done = []
            for a, b, ids in zip(*[batch.column(c).to_pylist() for c in ("key_a", "key_b", "ids")]):
                if (a, b) == last:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    done.append((*last, state.hexdigest()))
                last, state = (a, b), hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, row)) for row in done], kind)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(kind.names, (*last, state.hexdigest())))], kind)

    order = [*KEY, "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        chunks, "key_a long, key_b long, first long, ids string")
    return joined.repartition(*KEY).sortWithinPartitions(*KEY, "first").mapInArrow(digests, "key_a long, key_b long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree of ``turns`` (conv_id, turn, role, text), the root included.

    Turns are ordered by ``turn``, null first, equal ones by a hash of their content; null roles and
    texts count as empty.  ``conversations`` (conv_id) may name some that have no turns.  Rows without
    a conv_id are left out, repeated rows are turns of their own, and no conversations make no nodes.

    A node is named by its depth and its smallest conv_id.  ``n_convs`` conversations pass it,
    ``n_leaves`` childless nodes lie under it, and ``saved_chars`` of text need not be read again when
    each node's last turn under it is read once for all.  ``ends_sha256`` stands for the conversations
    that end there.
    """
    path = paths(turns)
    facts = path.groupBy("conv_id").agg(F.max("depth").alias("length"), F.max("upto").alias("total"))
    if conversations:
        named = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        facts = named.join(facts, "conv_id", "full").select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("length", "total")])
    facts = stored(facts, "trie-conversations")
    root = [F.lit(0).cast("long").alias(c) for c in ("block", "parent_a", "parent_b")]
    wide = blocks(path)
    silent = facts.where("length = 0").select("conv_id", *root, *[F.lit(None).cast(wide.schema[f"t{i}"].dataType).alias(f"t{i}") for i in range(1, WIDTH + 1)])
    wide = stored(wide.union(silent), "trie-blocks")

    # A conversation is the smallest one of the nodes from some depth on, down to its own end.  What
    # it adds to the tree is the text from there.
    first = rolled_up(wide.join(facts, "conv_id"), "max(length) AS longest").groupBy("conv_id").agg(
        F.min("depth").alias("from"), F.max((F.col("longest") == F.col("depth")).cast("long")).alias("leaf"))
    first = first.join(path.select("conv_id", F.col("depth").alias("from"), F.col("before").alias("shared")), ["conv_id", "from"], "left")
    first = stored(first.withColumn("shared", F.coalesce("shared", F.lit(0))), "trie-branches")
    added = facts.join(first, "conv_id", "left").select(
        "conv_id", "total", F.coalesce(F.col("total") - F.col("shared"), F.lit(0)).alias("own"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    nodes = rolled_up(wide.join(added, "conv_id"), "count(1) AS n_convs, sum(total) AS total, sum(own) AS own, sum(leaf) AS n_leaves")

    steps = path.select("conv_id", "depth", "before", *KEY, "parent_a", "parent_b")
    nodes = nodes.join(steps, ["conv_id", "depth"], "left").join(first.drop("leaf"), "conv_id")
    nodes = stored(nodes.select(
        "conv_id", "depth", "n_convs", "n_leaves", "from", "parent_a", "parent_b", *[F.coalesce(c, F.lit(0)).alias(c) for c in KEY],
        (F.col("total") - F.col("own") - F.col("shared") - (F.col("n_convs") - 1) * F.coalesce("before", F.lit(0))).alias("saved_chars")), "trie-nodes")

    # only where a conversation leaves its parent's path is the parent another one's node
    above = nodes.select(F.col("conv_id").alias("above"), (F.col("depth") + 1).alias("from"), F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"))
    turned = nodes.where("depth = from and depth > 0").join(above, ["from", "parent_a", "parent_b"]).select("conv_id", "depth", "above")
    nodes = nodes.join(turned, ["conv_id", "depth"], "left").withColumn(
        "parent_conv_id", F.when(F.col("depth") > 0, F.coalesce("above", "conv_id")))
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count(F.lit(1)).alias("n_children"))
    last = facts.join(steps.withColumnRenamed("depth", "length"), ["conv_id", "length"], "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in KEY])
    return (nodes.join(children, ["conv_id", "depth"], "left").join(id_digests(last), KEY, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_chars", F.coalesce("ends_sha256", F.lit(NO_IDS)).alias("ends_sha256")))
