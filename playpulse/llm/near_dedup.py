"""Groups of near-duplicate documents by a chosen-path set similarity join.

Each document's set of word runs is embedded as minwise values. In each of
several independent trees, all sets start in one node; a node chooses one or two
of the values (1.25 on average, so that a similar pair is expected to stay
together) and sends each set to the child its value names. Small nodes are
compared exhaustively; only larger ones branch on. Candidates are confirmed on
the documents' full sets, and confirmed links joined to groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playpulse.llm.components import connected_components
from playpulse.llm.scratch import read_table, stored
from playpulse.llm.words import NOT_SPACE, chunks, distinct_runs, find_words, mix, shingles

VALUES = 64  # minwise values of a set
TREES = 12
NODE_SIZE = 500  # sets of one node that a task compares with each other
LEVELS = (1, 2, 2)  # values that name a child, at each branching of a node that is still large
BROADCAST_ROWS = 2_000_000  # of 25 bytes each
SURE = 0.2  # how far below the threshold an estimate may lie (four standard deviations)

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_SKETCH = pa.struct([("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("minima", pa.binary())])


def document_sets(texts: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(values, bounds) of the distinct word runs of whole texts, chunk by chunk."""
    for _, data, offsets in chunks(texts):
        words = find_words(data, offsets, NOT_SPACE)
        yield distinct_runs(*shingles(words.hashes(), words.bounds, size))


def _sketch(texts: pa.Array, size: int) -> pa.Array:
    parts = []
    for values, bounds in document_sets(texts, size):
        counts = np.diff(bounds)
        full, starts = counts > 0, bounds[:-1][counts > 0]
        minima = np.zeros((len(counts), VALUES), dtype=np.uint32)
        digests = np.zeros((2, len(counts)), dtype=np.uint64)
        if len(starts):
            for k in range(VALUES):
                minima[full, k] = np.minimum.reduceat(values * _FACTORS[k], starts) >> np.uint64(32)
            digests[0, full] = np.add.reduceat(values, starts)
            digests[1, full] = np.add.reduceat(mix(values), starts)
        parts.append(pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), *[pa.array(d.view(np.int64)) for d in digests],
             pa.array([row.tobytes() for row in minima], pa.binary())], fields=list(_SKETCH)))
    return pa.concat_arrays(parts) if parts else pa.array([], _SKETCH)


def sketch_sets(text: Column, size: int) -> Column:
    """Struct of a text's number of distinct runs of `size` words, its set's digest and minwise values."""
    def sketch(texts: pa.Array) -> pa.Array:
        return _sketch(texts, size)

    return F.arrow_udf(sketch, "struct<n_shingles:long,set_a:long,set_b:long,minima:binary>")(text)


def _minima(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint32).reshape(-1, VALUES)


def _branch(nodes: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, child node) of each set: the node's own random numbers choose one value, and a second in a quarter of nodes."""
    draw = mix(nodes)
    rows = np.arange(len(nodes))
    second = np.flatnonzero((draw >> np.uint64(40)) % np.uint64(4) == 0)
    out_rows = np.concatenate([rows, second])
    chosen = np.concatenate([draw % np.uint64(VALUES), (draw[second] >> np.uint64(20)) % np.uint64(VALUES)]).astype(np.int64)
    value = minima[out_rows, chosen].astype(np.uint64)
    return out_rows, mix(mix(nodes[out_rows] + chosen.astype(np.uint64)) ^ value)


def _children(levels: int):
    """Descendants, `levels` further down, of (node, id, minima) rows; a null node stands for the roots of all trees."""
    def children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            minima = _minima(batch["minima"])
            ids = np.asarray(batch["id"])
            starts = ([np.full(len(ids), mix(np.array([t + 1], dtype=np.uint64))[0]) for t in range(TREES)]
                      if batch["node"].null_count else [np.asarray(batch["node"]).view(np.uint64)])
            for nodes in starts:
                rows = np.arange(len(ids))
                for _ in range(levels):
                    kept, nodes = _branch(nodes, minima[rows])
                    rows = rows[kept]
                yield pa.record_batch({"node": nodes.view(np.int64), "id": ids[rows]})
    return children


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Runs of rows with the same key, from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.asarray(batch[key])
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        if held and held[0][key][0].as_py() != keys[0]:  # the last run ended with its batch
            yield pa.Table.from_batches(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.Table.from_batches([*held, batch.slice(a, b - a)])
            held = []
        held.append(batch.slice(cuts[-2]))
    if held:
        yield pa.Table.from_batches(held)


def _column(rows: pa.Table, name: str) -> np.ndarray:
    return rows[name].combine_chunks().to_numpy(zero_copy_only=False)


def _likely(least: float):
    """Of each cell, the sets whose minwise values say that another one may be similar enough.

    The cell is renamed after its content, so that equal cells of several trees become one.
    """
    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _groups(batches, "cell"):
            ids, part, asks = (_column(cell, name) for name in ("id", "part", "asks"))
            minima, near = _minima(cell["minima"]), np.zeros(len(ids), dtype=bool)
            for i in np.flatnonzero(asks):
                alike = (part != part[i]) & ((minima == minima[i]).mean(axis=1) >= least)
                if alike.any():
                    near |= alike
                    near[i] = True
            if near.any():
                content = mix(ids[near].view(np.uint64)).sum(keepdims=True, dtype=np.uint64).view(np.int64)
                yield pa.record_batch({"cell": np.repeat(content, near.sum()), "id": ids[near], "part": part[near], "asks": asks[near]})
    return likely


def _connecting_links(sets: list[np.ndarray], part: np.ndarray, asks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links between full sets that connect different parts: enough to join all that any link would join."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    if not len(flat):
        return []
    part, out = part.copy(), []
    own = np.zeros(flat.max() + 1, dtype=np.int64)
    for i in np.flatnonzero(asks):
        # Sets of too different sizes can't share enough.
        rest = np.flatnonzero((part != part[i]) & (100 * sizes >= percent * sizes[i]) & (100 * sizes[i] >= percent * sizes))
        if not len(rest):
            continue
        own[flat[starts[i]: starts[i] + sizes[i]]] = 1
        shared = np.array([own[flat[starts[j]: starts[j] + sizes[j]]].sum() for j in rest])
        own[flat[starts[i]: starts[i] + sizes[i]]] = 0
        for j in rest[100 * shared >= percent * (sizes[rest] + sizes[i] - shared)]:
            if part[j] != part[i]:
                out.append((i, j))
                part[part == part[j]] = part[i]
    return out


def _confirmed(size: int, percent: int):
    """Connecting links of each cell's documents, by their full sets."""
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def with_sets() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [v[a:b].tobytes() for v, bounds in document_sets(batch["text"], size) for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.record_batch([*(batch[n] for n in ("cell", "id", "part", "asks")), pa.array(sets, pa.large_binary())],
                                      names=["cell", "id", "part", "asks", "set"])

        for cell in _groups(with_sets(), "cell"):
            sets = [np.frombuffer(s, dtype=np.uint64) for s in cell["set"].to_pylist()]
            ids = _column(cell, "id")
            links = _connecting_links(sets, _column(cell, "part"), _column(cell, "asks"), percent)
            if links:
                both = ids[np.array(links)]
                yield pa.record_batch({"a": both[:, 0].copy(), "b": both[:, 1].copy()})
    return confirm


def link_cells(cells: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(a, b) links in cells: rows (cell, id, part, asks) are compared where at least one asks and their parts differ."""
    kind = "cell long, id long, part long, asks boolean"
    likely = (cells.join(sets, "id").select("cell", "id", "part", "asks", "minima")
              .repartition("cell").sortWithinPartitions("cell", "id")
              .mapInArrow(_likely(percent / 100 - SURE), kind).distinct())
    likely = stored(likely, "cells")
    if likely.count() <= BROADCAST_ROWS:  # spares a shuffle of all texts
        likely = F.broadcast(likely)
    return stored(docs.join(likely, "id").select("cell", "id", "part", "asks", "text")
                  .repartition("cell").sortWithinPartitions("cell", "id")
                  .mapInArrow(_confirmed(size, percent), "a long, b long"), "links")


def candidate_nodes(sets: DataFrame) -> DataFrame:
    """(node, id, n, low) of the trees' last nodes with at least two sets; equal nodes count once.

    Nodes that are still large at the greatest depth hold sets that no value tells apart; they stay whole.
    """
    done = []
    frontier = sets.select(F.lit(None).cast("long").alias("node"), "id", "minima")
    for step, levels in enumerate(LEVELS, 1):
        rows = stored(frontier.mapInArrow(_children(levels), "node long, id long").distinct(), "tree-nodes")
        sizes = stored(rows.groupBy("node").agg(
            F.count(F.lit(1)).alias("n"), F.min("id").alias("low"), F.bit_xor(F.xxhash64("id")).alias("content"))
            .where("n > 1"), "node-sizes")
        last = F.col("n") <= NODE_SIZE if step < len(LEVELS) else F.lit(True)
        once = sizes.where(last).groupBy("n", "low", "content").agg(F.min("node").alias("node"))
        done.append(rows.join(once, "node").select("node", "id", "n", "low", "content"))
        large = sizes.where(~last)
        if large.isEmpty():
            break
        frontier = rows.join(large.select("node"), "node").join(sets, "id").select("node", "id", "minima")
    nodes = done[0]
    for more in done[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def _blocks_of_nodes(nodes: DataFrame) -> DataFrame:
    """Cells of at most about NODE_SIZE sets: a larger node is cut into blocks, which meet in its first set.

    Each set joins the blocks of its largest node only; `_across_blocks` compares what stays apart in all large nodes.
    """
    large = F.col("n") > NODE_SIZE
    own = F.max(F.struct("n", "node")).over(Window.partitionBy("id")).getField("node")
    nodes = nodes.where(~large).unionByName(
        nodes.where(large).withColumn("own", own).where("node = own OR id = low").drop("own"))
    blocks = F.ceil(F.col("n") / NODE_SIZE)
    block = F.when(F.col("id") == F.col("low"), F.sequence(F.lit(0), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("id"), blocks)))
    return (nodes.select("id", "node", F.explode(block).alias("block"))
            .select(F.xxhash64("node", "block").alias("cell"), "id", F.col("id").alias("part"), F.lit(True).alias("asks")))


def _across_blocks(nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """Cells that compare what is still apart in nodes of several blocks.

    Sets outside a node's largest component ask, block by block, all its blocks; few do, as
    similar sets are mostly connected by now.
    """
    nodes = (nodes.where(F.col("n") > NODE_SIZE).join(groups, "id", "left")
             .withColumn("part", F.coalesce("component", "id")))
    parts = nodes.groupBy("node", "part").agg(F.count(F.lit(1)).alias("size"))
    main = parts.groupBy("node").agg(F.max_by("part", F.struct("size", "part")).alias("main"),
                                     (F.sum("size") - F.max("size")).alias("askers")).where("askers > 0")
    rows = nodes.join(main, "node").withColumn("asks", F.col("part") != F.col("main"))
    all_asking, all_blocks = F.ceil(F.col("askers") / NODE_SIZE), F.ceil(F.col("n") / NODE_SIZE)
    answers = rows.select("node", "id", "part", F.explode(F.sequence(F.lit(0), all_asking - 1)).alias("q"),
                          F.pmod(F.xxhash64(F.lit(1), "id"), all_blocks).alias("r"), F.lit(False).alias("asks"))
    queries = rows.where("asks").select("node", "id", "part", F.pmod(F.xxhash64("id"), all_asking).alias("q"),
                                        F.explode(F.sequence(F.lit(0), all_blocks - 1)).alias("r"), F.lit(True).alias("asks"))
    return (answers.unionByName(queries).groupBy("node", "q", "r", "id", "part").agg(F.max("asks").alias("asks"))
            .select(F.xxhash64("node", "q", "r").alias("cell"), "id", "part", "asks"))


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row.

    Two documents are linked when their sets of runs of `size` words share at
    least `percent` of their union; a component is what links connect, named by its
    smallest id, whose row is kept. Texts with fewer words have their word sequence as
    their only run; null, empty and blank texts are linked with nothing. Ids are
    integers; rows that repeat an id are judged by their own text, and only those that
    repeat the text too are kept together; a row without an id is its own component and
    kept, unless a row with an id has the same runs. An empty table gives an empty result.
    """
    doc = F.col(id_col).cast("long")
    # Inside the join a document is named by id and text, as different texts may share an id.
    docs = docs.select(F.xxhash64(doc, F.col(text_col)).alias("id"), doc.alias("doc"), F.col(text_col).alias("text"))
    sketches = stored(docs.select("id", "doc", sketch_sets(F.col("text"), size).alias("s")).select("id", "doc", "s.*"), "sketches")
    digest = ["set_a", "set_b", "n_shingles"]
    members = sketches.where("n_shingles > 0 AND doc IS NOT NULL")
    same = stored(members.groupBy(*digest, "minima").agg(F.min(F.struct("doc", "id")).alias("first"))
                  .select(*digest, "minima", "first", F.col("first.id").alias("owner")), "distinct-sets")
    sets, same = same.select(F.col("owner").alias("id"), "minima"), same.drop("minima")

    nodes = stored(candidate_nodes(sets), "nodes")
    links = link_cells(_blocks_of_nodes(nodes), sets, docs, size, percent)
    groups = stored(connected_components(links), "components")
    if not nodes.where(F.col("n") > NODE_SIZE).isEmpty():
        more = link_cells(_across_blocks(nodes, groups), sets, docs, size, percent)
        if not more.isEmpty():
            groups = stored(connected_components(links.unionByName(more)), "components")

    linked = same.join(groups.withColumnRenamed("id", "owner"), "owner")
    firsts = linked.groupBy("component").agg(F.min("first").alias("lowest"))
    lowest = groups.join(firsts, "component").select(F.col("id").alias("owner"), "lowest")
    first = F.coalesce("lowest", "first")
    return (sketches.join(same, digest, "left").join(lowest, "owner", "left")
            .select(F.col("doc").alias(id_col), "n_shingles", F.coalesce(first["doc"], "doc").alias("component_id"),
                    F.coalesce(first["id"] == F.col("id"), F.lit(True)).alias("kept")))


def group_near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, on runs of four words."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"), size=4)
