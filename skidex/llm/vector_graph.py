"""Near-duplicate vectors through a pruned neighbour graph.

Vectors are dealt to overlapping shards around cluster centres.  In every shard a flat graph is built:
nodes enter in batches, search their neighbours from the medoid, and keep few, well-spread edges
(robust pruning).  The adjacency lists of a shard's build passes are joined, and every node then
searches the graph greedily from the medoid and widens the search as long as it finds vectors within
range.  All links are verified with the exact cosine in double precision.  Equal vectors are one node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skidex.llm.links import components
from skidex.llm.similarity_join import grouped
from skidex.llm.tables import load, stored

DEGREE = 24
BEAM = 32
ALPHA = 1.2
SHARD = 4096
CENTRE_SAMPLE = 20_000
MOST_CENTRES = 4096


def centres(vectors: DataFrame, count: int) -> np.ndarray:
    """Unit cluster centres from at most ``CENTRE_SAMPLE`` vectors; a bounded array."""
    sample = vectors.orderBy(F.xxhash64("unit")).limit(CENTRE_SAMPLE).select("unit").toPandas()["unit"]
    points = np.stack(sample.to_numpy()).astype(np.float32)
    found = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)]
    for _ in range(8):
        nearest = np.concatenate([(points[i:i + 2000] @ found.T).argmax(axis=1) for i in range(0, len(points), 2000)])
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, points)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        found = np.where(norms > 0, sums / np.maximum(norms, 1e-12), found)
    return found


def prune(points: np.ndarray, own: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Robust pruning of each row of candidates ``near`` (-1: none) around the nodes ``own``.

    The closest candidate stays and removes those that it is ``ALPHA`` times closer to than the node.
    """
    near = np.where(near == own[:, None], -1, near)
    far = 2 - 2 * np.einsum("nd,nkd->nk", points[own], points[near])
    far[near < 0] = np.inf
    order = np.argsort(far, axis=1, kind="stable")
    near, far = np.take_along_axis(near, order, 1), np.take_along_axis(far, order, 1)
    far[:, 1:][near[:, 1:] == near[:, :-1]] = np.inf
    kept = np.full((len(own), DEGREE), -1)
    rows = np.arange(len(own))
    for k in range(DEGREE):
        best = far.argmin(axis=1)
        alive = np.isfinite(far[rows, best])
        if not alive.any():
            break
        chosen = near[rows, best]
        kept[alive, k] = chosen[alive]
        between = 2 - 2 * np.einsum("nd,nkd->nk", points[chosen], points[near])
        far[(ALPHA ** 2 * between <= far) | (near == chosen[:, None])] = np.inf
    return kept


def search(points: np.ndarray, graph: np.ndarray, queries: np.ndarray, start: int, beam: int = BEAM) -> np.ndarray:
    """Greedy search from ``start`` for all query nodes at once: their ``beam`` closest nodes found."""
    rows = np.arange(len(queries))[:, None]
    found = np.full((len(queries), beam), -1)
    found[:, 0] = start
    likeness = np.full(found.shape, -np.inf)
    likeness[:, 0] = points[queries] @ points[start]
    visited = np.zeros(found.shape, dtype=bool)
    while True:
        open_ones = np.where(visited | (found < 0), -np.inf, likeness)
        best = open_ones.argmax(axis=1)
        active = np.flatnonzero(np.isfinite(open_ones[rows[:, 0], best]))
        if not len(active):
            return found
        visited[active, best[active]] = True
        near = graph[found[active, best[active]]]
        known = (near[:, :, None] == found[active][:, None, :]).any(axis=2) | (near < 0)
        close = np.einsum("nd,nkd->nk", points[queries[active]], points[near])
        close[known] = -np.inf
        near = np.where(known, -1, near)
        all_near, all_close = np.c_[found[active], near], np.c_[likeness[active], close]
        all_seen = np.c_[visited[active], np.zeros(near.shape, dtype=bool)]
        top = np.argsort(-all_close, axis=1, kind="stable")[:, :beam]
        found[active], likeness[active], visited[active] = (np.take_along_axis(v, top, 1) for v in (all_near, all_close, all_seen))


def build(points: np.ndarray) -> tuple[np.ndarray, int]:
    """Adjacency lists (-1: none) and the medoid."""
    n = len(points)
    medoid = int((points @ points.mean(axis=0)).argmax())
    graph = np.full((n, DEGREE), -1)
    order = np.random.default_rng(3).permutation(n)
    order = np.r_[medoid, order[order != medoid]]
    steps = [(1, min(n, 33))]
    while steps[-1][1] < n:
        steps.append((steps[-1][1], min(n, 2 * steps[-1][1])))
    # nodes of one batch don't meet when they enter, so a second pass searches the whole graph
    again = [(i, min(n, i + 1024)) for i in range(0, n, 1024)]
    for step, (begin, end) in enumerate(steps + again):
        batch = order[begin:end]
        if step >= len(steps):
            more = graph[batch]
        else:
            more = np.repeat(order[None, max(0, begin - 8):begin] if step else order[None, :end], len(batch), 0)
        graph[batch] = prune(points, batch, np.c_[search(points, graph, batch, medoid), more])
        # the reverse edges join the lists of their ends
        source, target = np.repeat(batch, DEGREE), graph[batch].reshape(-1)
        source, target = source[target >= 0], target[target >= 0]
        by_target = np.argsort(target, kind="stable")
        source, target = source[by_target], target[by_target]
        ends, first, count = np.unique(target, return_index=True, return_counts=True)
        place = np.arange(len(target)) - np.repeat(first, count)
        for i in range(0, int(place.max(initial=-1)) + 1, DEGREE):
            part = (place >= i) & (place < i + DEGREE)
            own, at = np.unique(target[part], return_inverse=True)
            more = np.full((len(own), DEGREE), -1)
            more[at, place[part] - i] = source[part]
            graph[own] = prune(points, own, np.c_[graph[own], more])
    return graph, medoid


def in_range(points: np.ndarray, exact: np.ndarray, graph: np.ndarray, medoid: int, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """For every node, the other nodes within range that the widening search reaches."""
    n = len(points)
    back = np.argsort(graph.reshape(-1), kind="stable")
    ends = np.searchsorted(graph.reshape(-1)[back], np.arange(n + 1))
    for begin in range(0, n, 512):
        own = np.arange(begin, min(n, begin + 512))
        seen = np.zeros((len(own), n), dtype=bool)
        inside = np.zeros((len(own), n), dtype=bool)
        found = search(points, graph, own, medoid)
        query, node = np.nonzero(found >= 0)
        node = found[query, node]
        query, node = np.r_[query, np.arange(len(own))], np.r_[node, own]
        while len(query):
            fresh = np.unique(query * n + node)
            query, node = fresh // n, fresh % n
            new = ~seen[query, node]
            query, node = query[new], node[new]
            seen[query, node] = True
            close = np.concatenate([np.einsum("nd,nd->n", exact[own[query[i:i + 50_000]]], exact[node[i:i + 50_000]])
                                    for i in range(0, len(query), 50_000)] or [np.zeros(0)]) >= least
            query, node = query[close], node[close]
            inside[query, node] = True
            # edges count both ways
            out_query, out = np.repeat(query, DEGREE), graph[node].reshape(-1)
            degree = ends[node + 1] - ends[node]
            shift = np.arange(degree.sum()) - np.repeat(np.cumsum(degree) - degree, degree)
            into = back[np.repeat(ends[node], degree) + shift] // DEGREE
            query, node = np.r_[out_query[out >= 0], np.repeat(query, degree)], np.r_[out[out >= 0], into]
        inside[np.arange(len(own)), own] = False
        for k, i in enumerate(own.tolist()):
            yield i, np.flatnonzero(inside[k])


def roots(lowest: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """The lowest node of each node's group; ``lowest`` leads there step by step."""
    while (lowest[nodes] != nodes).any():
        nodes = lowest[nodes]
    return nodes


def unite(lowest: np.ndarray, nodes: np.ndarray) -> None:
    """Make one group of the groups of all ``nodes``."""
    ends = roots(lowest, nodes)
    lowest[ends] = lowest[nodes] = ends.min()


def _unit_nodes(vectors: DataFrame) -> DataFrame:
    """One node for each distinct vector and label, with its number of copies and unit vector."""
    plain = vectors.select("vec_id", "label", F.transform("embedding", lambda x: x.cast("double") + F.lit(0.0)).alias("embedding"))
    valid = plain.where(F.col("label").isNotNull() & ~F.exists(
        "embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    # scaled by the largest component first, so squares neither overflow nor vanish
    largest = F.array_max(F.transform("embedding", F.abs))
    scaled = valid.withColumn("largest", largest).where("largest > 0").withColumn(
        "scaled", F.transform("embedding", lambda x: x / F.col("largest")))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda total, x: total + x * x))
    return (scaled.withColumn("norm", norm).select("vec_id", "label", F.transform("scaled", lambda x: x / F.col("norm")).alias("unit")))


def shards_of(unit: np.ndarray, middle: np.ndarray, least: float, overlap: int) -> np.ndarray:
    """The shards that a unit vector goes to, in ascending order: that of its nearest centre and some next to it.

    Two vectors in range of each other on both sides of a border need to meet only once, so the one on
    the side of the lower number crosses, and only if the border is within range.
    """
    likeness = middle @ unit
    near = np.argsort(-likeness, kind="stable")[:overlap]
    apart = np.linalg.norm(middle[near[0]] - middle[near], axis=1)
    crosses = (near > near[0]) & (likeness[near[0]] - likeness[near] <= np.sqrt(2 - 2 * least) * apart + 1e-6)
    return np.r_[near[0], np.sort(near[crosses])]


def find_links(vectors: DataFrame, least: float = 0.93, overlap: int = 4) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors link when their labels are equal and their cosine is at least ``least``.  Rows without a
    label, and null, zero or non-finite vectors, link with nothing.  Repeated rows are copies that
    link with each other.  Every vector goes to one to ``overlap`` of
    the nearest shards.
    """
    units = stored(_unit_nodes(vectors), "vector-units")
    nodes = units.groupBy("label", "unit").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("lowest"))
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "vector-nodes")
    largest = nodes.groupBy("label", F.size("unit").alias("size")).count().agg(F.max("count")).first()[0]
    if not largest:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    sizes = [row["size"] for row in nodes.groupBy(F.size("unit").alias("size")).count().orderBy(F.desc("count")).limit(16).collect()]
    middle = {size: centres(nodes.where(F.size("unit") == size), min(MOST_CENTRES, -(-largest // SHARD))) for size in sizes}

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [shards_of(unit.astype(np.float32), middle[len(unit)], least, overlap) if len(unit) in middle else np.zeros(1, dtype=np.int64)
                     for unit in batch.column("unit").to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int64()))], names=[*batch.schema.names, "cells"])

    label = nodes.schema["label"].dataType.simpleString()
    placed = nodes.mapInArrow(assign, f"label {label}, unit array<double>, copies long, lowest long, node long, cells array<long>")
    placed = stored(placed.withColumn("size", F.size("unit")), "vector-cells")
    cells = placed.withColumn("cell", F.explode("cells"))
    key = ["label", "size", "cell"]
    # a crowded cell is searched in pairs of blocks
    blocks = cells.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).alias("blocks"))
    dealt = (cells.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .withColumn("shard", F.xxhash64(*key, F.least("own", "other"), F.greatest("own", "other")))
             .withColumn("cross", F.col("own") != F.col("other"))
             .select("shard", "cross", "own", "cell", "cells", "node", "copies", "unit").repartition("shard").sortWithinPartitions("shard", "node"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in grouped(batches, ["shard"]):
            exact = np.stack(shard.column("unit").to_numpy(zero_copy_only=False))
            node, copies, own = (shard.column(c).to_numpy() for c in ("node", "copies", "own"))
            cross, cell = shard.column("cross")[0].as_py(), shard.column("cell")[0].as_py()
            width = max(map(len, lists := shard.column("cells").to_pylist()))
            cells = np.array([one + [-1] * (width - len(one)) for one in lists])
            points = exact.astype(np.float32)
            graph, medoid = build(points)
            count, lowest = np.zeros(len(node), dtype=np.int64), np.arange(len(node))
            for i, near in in_range(points, exact, graph, medoid, least):
                unite(lowest, np.r_[i, near])
                if cross:
                    near = near[own[near] != own[i]]
                if not len(near):
                    continue
                # two nodes may meet in several cells: only the first one that they share counts them
                shared = (cells[near][:, :, None] == cells[i]) & (cells[near][:, :, None] >= 0)
                first = np.where(shared.any(axis=2), cells[near], np.iinfo(np.int64).max).min(axis=1)
                count[i] = copies[near[first == cell]].sum()
            lowest = roots(lowest, lowest)
            has = np.flatnonzero((count > 0) | (lowest != np.arange(len(node))))
            if len(has):
                yield pa.RecordBatch.from_arrays([pa.array(node[has]), pa.array(count[has]), pa.array(node[lowest[has]])], names=["node", "n", "to"])

    found = stored(dealt.mapInArrow(link, "node long, n long, to long"), "vector-links")
    counts = found.groupBy("node").agg(F.sum("n").alias("n"))
    labels = components(found.where("node != to").select(F.col("node").alias("x"), F.col("to").alias("y")))
    group = F.coalesce("group", "node")
    joined = (placed.drop("cells").join(counts, "node", "left")
              .join(labels.toDF("node", "group"), "node", "left").withColumn("group", group))
    lowest = joined.groupBy("group").agg(F.min("lowest").alias("component_id"))
    answer = joined.join(lowest, "group").select(
        "label", "unit", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    answer = (units.join(answer, ["label", "unit"]).groupBy("vec_id")
              .agg(F.max("n_links").alias("n_links"), F.min("component_id").alias("component_id")))
    return (vectors.select("vec_id").join(answer, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def recall(vectors: DataFrame, found: DataFrame, least: float = 0.93, queries: int = 200) -> float:
    """Share of the true links that ``found`` counts, for at most ``queries`` vectors.

    The sample is compared with every vector, block by block.
    """
    sample = _unit_nodes(vectors).orderBy(F.xxhash64("vec_id")).limit(queries).toPandas()
    own, labels, ids = np.stack(sample["unit"].to_numpy()), sample["label"].to_numpy(), sample["vec_id"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids), dtype=np.int64)
        for batch in batches:
            units = np.stack(batch.column("unit").to_numpy(zero_copy_only=False))
            near = (own @ units.T >= least) & (labels[:, None] == batch.column("label").to_numpy()) & (ids[:, None] != batch.column("vec_id").to_numpy())
            total += near.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(total)], names=["vec_id", "n"])

    true = _unit_nodes(vectors).mapInArrow(count, "vec_id long, n long").groupBy("vec_id").agg(F.sum("n").alias("n"))
    row = true.join(found, "vec_id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return row[1] / row[0] if row[0] else 1.0


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of all embeddings."""
    return find_links(load(spark, folder, "embeddings"))
