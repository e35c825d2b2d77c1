"""Groups of documents whose shingle sets overlap: a grouped prefix join.

All sets order their shingles alike, common ones last.  Two sets whose Jaccard similarity reaches
the threshold then share a shingle in their first few (the prefix).  Equal sets are one node, and
nodes of equal size and equal prefix form one group, which enters the join once.

The answer is connected components, so pairs inside a component need no test.  First, every shared
prefix shingle tests its groups against one head only, which joins large groups of copies in linear
work.  Then the nodes behind a shingle are expanded, and only those in different components are
compared: by size, by a bitmap that bounds their difference from below, and at last exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.links import components
from skidex.llm.shingles import mixed, shingle_sets
from skidex.llm.tables import held, load, small, stored

FREQUENT = 1 << 16  # shingles known by frequency; the others are ordered by hash
BITMAP = 2048
BLOCK = 2048
SLICES = 4


def summarized(docs: DataFrame, width: int) -> tuple[DataFrame, np.ndarray]:
    """(doc_id, text_hash, size, a, b) of every row, and (hash, count) of the most frequent shingles, sorted by hash.

    One pass gives both.  For the counts every task keeps a summary of fixed size: when it overflows, all
    counts drop by the largest one that has no room.  So no shingle that fills more than 1 / FREQUENT of
    a task's text is missed.  The counts only decide the order of shingles, which any order would keep right.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    numbers = ["size", "a", "b", "shingle", "n"]

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
        own = []
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                sets = shingle_sets(part.column("text").to_pylist(), width)
                seen, times = np.unique(np.concatenate(sets), return_counts=True)
                merged, place = np.unique(np.concatenate([keys, seen]), return_inverse=True)
                total = np.bincount(place, np.concatenate([counts, times]), len(merged)).astype(np.int64)
                if len(merged) > FREQUENT:
                    total -= np.partition(total, -FREQUENT - 1)[-FREQUENT - 1]
                keys, counts = merged[total > 0], total[total > 0]
                described = zip(*[(len(hashes), *_digest(hashes)) for hashes in sets])
                own = [part.column("doc_id"), part.column("text_hash")]
                yield pa.RecordBatch.from_arrays([*own, *[pa.array(c, pa.int64()) for c in described], *[pa.nulls(len(sets), pa.int64())] * 2],
                                                 names=["doc_id", "text_hash", *numbers])
        keep = np.flatnonzero(counts > 1)
        if len(keep):
            yield pa.RecordBatch.from_arrays(
                [*[pa.nulls(len(keep), column.type) for column in own], *[pa.nulls(len(keep), pa.int64())] * 3,
                 pa.array(keys[keep].view(np.int64)), pa.array(counts[keep])], names=["doc_id", "text_hash", *numbers])

    found = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        summarize, f"doc_id {id_type}, text_hash long, " + ", ".join(f"{c} long" for c in numbers)), "join-documents")
    rows = (found.where("shingle is not null").groupBy("shingle").agg(F.sum("n").alias("n"))
            .where(F.col("n") > 2).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas())
    table = np.stack([rows["shingle"].to_numpy(np.int64), rows["n"].to_numpy(np.int64)]).view(np.uint64)
    return found.where("shingle is null").select("doc_id", "text_hash", "size", "a", "b"), table[:, np.argsort(table[0])]


def _digest(hashes: np.ndarray) -> list[int]:
    """Two 64-bit sums that stand for a whole set."""
    return [int(mixed(hashes ^ np.uint64(seed)).sum(dtype=np.uint64).astype(np.int64)) for seed in (1, 2)]


SETS = pa.schema([("size", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("prefix_a", pa.int64()), ("prefix_b", pa.int64()),
                  ("prefix", pa.list_(pa.int64())), ("bits", pa.list_(pa.int64()))])
SETS_SQL = "size long, a long, b long, prefix_a long, prefix_b long, prefix array<long>, bits array<long>"


def with_prefixes(docs: DataFrame, frequent: np.ndarray, width: int, percent: int) -> DataFrame:
    """(doc_id, text_hash) with each set's size, digests, prefix and parity bitmap."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, counts = frequent
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                part = batch.slice(i, 2000)
                rows = []
                for hashes in shingle_sets(part.column("text").to_pylist(), width):
                    size = len(hashes)
                    order = hashes
                    if len(known) and size:
                        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                        often = np.where(known[at] == hashes, counts[at], 0)
                        order = hashes[np.argsort(often, kind="stable")]
                    prefix = order[:size - -(-percent * size // 100) + 1] if size else order
                    parity = np.bincount((hashes % np.uint64(BITMAP)).astype(np.int64), minlength=BITMAP) & 1
                    bits = np.packbits(parity.astype(np.uint8)).view(np.int64)
                    rows.append([size, *_digest(hashes), *_digest(prefix), prefix.view(np.int64), bits])
                columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), SETS.types)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_hash"), *columns],
                                                 names=["doc_id", "text_hash", *SETS.names])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
            .mapInArrow(describe, f"doc_id {id_type}, text_hash long, {SETS_SQL}"))


def _alike(common: Column, size_a: Column, size_b: Column, percent: int) -> Column:
    return common * 100 >= (size_a + size_b - common) * percent


def _near_size(size_a: Column, size_b: Column, percent: int) -> Column:
    return F.least(size_a, size_b) * 100 >= F.greatest(size_a, size_b) * percent


def verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, width: int, percent: int) -> DataFrame:
    """The (x, y) pairs of nodes that reach the threshold.

    The bitmap first drops pairs whose sets surely differ too much, at first folded to an eighth: most
    pairs fail there, and little is shuffled for them.  Only for the rest are texts read again and whole
    sets compared.
    """
    def alike(found: DataFrame, words: int) -> DataFrame:
        fold = [functools.reduce(Column.bitwiseXOR, [F.get("bits", F.lit(at)) for at in range(i, BITMAP // 64, words)]) for i in range(words)]
        for name in ("x", "y"):
            own = nodes.select(F.col("node").alias(name), F.col("size").alias(f"size_{name}"), *[b.alias(f"{name}{i}") for i, b in enumerate(fold)])
            found = found.join(own, name)
        differ = sum(F.bit_count(F.col(f"x{i}").bitwiseXOR(F.col(f"y{i}"))) for i in range(words))
        # |difference| = |x| + |y| - 2 |common|, and common is at least percent / (100 + percent) of |x| + |y|
        may = differ * (100 + percent) <= (F.col("size_x") + F.col("size_y")) * (100 - percent)
        return stored(found.where(may).select("x", "y", "size_x", "size_y"), "join-pairs")

    left = alike(alike(pairs, BITMAP // 512).select("x", "y"), BITMAP // 64)
    wanted = left.select(F.explode(F.array("x", "y")).alias("node")).distinct().join(nodes, "node")
    wanted = stored(wanted.select("node", "source", "size", "a", "b"), "join-nodes")
    sources = wanted.select(F.col("source.doc_id").alias("_id"), F.col("source.text_hash").alias("_hash"))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).join(
        small(sources), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")), "left_semi")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 2000):
                sets = shingle_sets(batch.column("text").slice(i, 2000).to_pylist(), width)
                digests = [_digest(hashes) for hashes in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([len(s) for s in sets], pa.int64()), pa.array([d[0] for d in digests], pa.int64()),
                     pa.array([d[1] for d in digests], pa.int64()), pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    names=["size", "a", "b", "items"])

    sets = (texts.select("text").mapInArrow(whole, "size long, a long, b long, items array<long>")
            .dropDuplicates(["size", "a", "b"]).join(wanted.drop("source"), ["size", "a", "b"]))
    common = F.size(F.array_intersect("items_x", "items_y"))
    found = []
    with held(sets.select("node", "items"), "join-items") as sets:
        # a slice of the pairs at a time, as whole sets travel with them
        for part in range(SLICES):
            some = left.where(F.pmod(F.xxhash64("x"), F.lit(SLICES)) == part)
            pairs = some.join(sets.toDF("x", "items_x"), "x").join(sets.toDF("y", "items_y"), "y")
            found.append(stored(pairs.where(_alike(common, F.col("size_x"), F.col("size_y"), percent)).select("x", "y"), "join-links"))
    return functools.reduce(DataFrame.union, found)


def across(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes behind one shingle that lie in different components and may be alike.

    ``entries`` has shingle, n (nodes behind it), node, label, size, bits.  Shingles with many nodes
    are compared in pairs of blocks, so no task holds more than two blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    spread = (entries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
              .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))
    keys = ["shingle", "i", "j"]
    spread = spread.select(*keys, "own", "node", "label", "size", "bits").repartition(*keys).sortWithinPartitions(*keys)

    def pairs(group: pa.Table) -> list[tuple[int, int]]:
        node, label, size, own = (group.column(c).to_numpy() for c in ("node", "label", "size", "own"))
        bits = np.stack(group.column("bits").to_numpy(zero_copy_only=False)).view(np.uint64)
        cross = group.column("i")[0].as_py() != group.column("j")[0].as_py()
        found = []
        for k in range(len(node) - 1):
            later = slice(k + 1, None)
            ok = (label[later] != label[k]) & (np.minimum(size[later], size[k]) * 100 >= np.maximum(size[later], size[k]) * percent)
            if cross:
                ok &= own[later] != own[k]
            at = np.flatnonzero(ok) + k + 1
            if len(at):
                differ = np.bitwise_count(bits[at] ^ bits[k]).sum(axis=1, dtype=np.int64)
                at = at[differ * (100 + percent) <= (size[at] + size[k]) * (100 - percent)]
                found += [(min(node[k], other), max(node[k], other)) for other in node[at]]
        return found

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in grouped(batches, keys):
            if found := pairs(group):
                yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["x", "y"])

    return spread.mapInArrow(compare, "x long, y long").distinct()


def grouped(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of rows with equal keys, from batches sorted by them."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        columns = [batch.column(k).to_numpy() for k in keys]
        change = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        table = pa.Table.from_batches([batch])
        for start, end in zip([0, *change.tolist()], [*change.tolist(), batch.num_rows]):
            key = tuple(c[start] for c in columns)
            if held and key != last:
                yield pa.concat_tables(held)
                held = []
            held.append(table.slice(start, end - start))
            last = key
    if held:
        yield pa.concat_tables(held)


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, text_hash) of every row.

    Two documents link when their sets of ``width``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100; component_id is the lowest doc_id that links lead to.  Empty and null
    texts link with nothing.  Repeated rows are copies of each other.
    """
    docs = docs.select("doc_id", "text")
    sets, frequent = summarized(docs, width)
    digest = ["size", "a", "b"]
    nodes = (with_prefixes(docs, frequent, width, percent).where("size > 0").groupBy(*digest)
             .agg(F.min("doc_id").alias("doc_id"), F.min(F.struct("doc_id", "text_hash")).alias("source"),
                  *[F.any_value(c).alias(c) for c in ("prefix_a", "prefix_b", "prefix", "bits")])
             .withColumn("node", F.monotonically_increasing_id()))
    nodes = stored(nodes, "join-sets")
    group = ["size", "prefix_a", "prefix_b"]
    heads = nodes.groupBy(*group).agg(F.min(F.struct("doc_id", "node"))["node"].alias("head"))
    owners = stored(nodes.select("node", "doc_id", *group).join(heads, group).select("node", "head", "doc_id", "size"), "join-owners")
    # one slice of the shingles at a time, as each needs disk for its shuffle until its write ends
    parts = []
    for part in range(SLICES):
        # one shuffle serves both the count and the join, as both read the same rows and columns of it
        entries = (nodes.where("node is not null").select("node", F.explode("prefix").alias("shingle"))
                   .where(F.pmod("shingle", F.lit(SLICES)) == part).repartition("shingle"))
        shared = (entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("low"), F.max("node").alias("high"))
                  .where("low < high").select("shingle", "n"))
        # most entries share no shingle, so the rest of a node's columns joins after them
        parts.append(stored(entries.join(shared, "shingle").join(owners, "node"), "join-entries"))
    entries = functools.reduce(DataFrame.union, parts)

    # every group against one head behind each shingle, every member against the head of its group
    first = entries.where("node = head").groupBy("shingle").agg(F.min(F.struct("doc_id", "node", "size")).alias("first"))
    tested = (entries.where("node = head").join(first, "shingle")
              .where(_near_size(F.col("size"), F.col("first.size"), percent))
              .select(F.col("first.node").alias("p"), F.col("node").alias("q"))
              .union(entries.select("head", "node")).where("p != q")
              .select(F.least("p", "q").alias("x"), F.greatest("p", "q").alias("y")).distinct())
    tested = stored(tested, "join-tested")
    links = verify(tested, nodes, docs, width, percent)

    # what is left: nodes behind one shingle that are still in different components
    labels = components(links)
    labelled = entries.where("n > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    apart = labelled.groupBy("shingle").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    open_entries = labelled.join(apart.select("shingle"), "shingle").join(nodes.select("node", "bits"), "node")
    more = across(open_entries, percent).join(tested, ["x", "y"], "left_anti")
    links = links.union(verify(more, nodes, docs, width, percent))

    label = F.coalesce("label", "node")
    placed = nodes.select("node", "doc_id", *digest).join(components(links), "node", "left").withColumn("label", label)
    lowest = placed.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    placed = placed.join(lowest, "label").select(*digest, "component_id")
    return (sets.select("doc_id", "text_hash", *digest).join(placed, digest, "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    "text_hash"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near-duplicates: of every group, the one with the lowest id stays.

    Documents without text are in no group and stay.
    """
    groups = stored(similar_groups(docs, width, percent), "join-groups")
    copies = small(groups.where(~F.col("doc_id").eqNullSafe(F.col("component_id")))
                   .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct())
    kept = docs.join(copies, docs["doc_id"].eqNullSafe(copies["_id"]) & (F.xxhash64(docs["text"]) == copies["_hash"]), "left_anti")
    if groups.groupBy("doc_id", "text_hash").count().where("count > 1").isEmpty():
        return kept
    return kept.dropDuplicates(["doc_id", "text"])


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity of 0.85 or more."""
    return similar_groups(load(spark, folder, "documents"), width=4, percent=85).drop("text_hash")
