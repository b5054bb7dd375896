"""Finds near copies among embeddings: vectors of one label with a cosine of 0.93 or more.

Equal vectors are one node.  The top of a cover tree, from a fixed number of vectors,
deals the nodes of a label to cells, and cells are packed into blocks of a bounded size.
Two blocks meet in one task only with those cells whose balls are close enough for a
link.  There, a dual traversal of cover trees counts the links exactly and joins linked
nodes, without listing the pairs of dense groups.  Each task gives one row per linked node;
connected components over these rows are the classes.

The number of block pairs of one label grows with the square of its blocks unless its
vectors are clustered: no bound can tell apart vectors that are all equally far from each
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from incident_analytics.llm.cover_tree import CoverTree, Links
from incident_analytics.llm.near_dedup import connected_components
from incident_analytics.llm.tables import join_counted, stored

MIN_COSINE = 0.93
BLOCK_NODES = 4096
#: Vectors at the top of the tree, chosen by their digests.
TOP_CENTRES = 256

_NODE = "struct<no_id: boolean, id: long, digest: binary>"


@F.arrow_udf(T.BinaryType())
def unit_vectors(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each vector at length 1, as the bytes of its doubles; null if it is null, empty
    or zero, or has null or non-finite components."""
    for column in columns:
        sizes = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
        values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        finite = np.bincount(owner, ~np.isfinite(values), len(sizes)) == 0
        values = np.where(finite[owner], values, 0)
        # Scaled by the largest component first, so that no square is too large or small.
        largest = np.zeros(len(sizes))
        np.maximum.at(largest, owner, np.abs(values))
        valid = largest > 0
        values, owner = values[valid[owner]], owner[valid[owner]]
        values = values / largest[owner]
        values /= np.sqrt(np.bincount(owner, values * values, len(sizes)))[owner]
        ends = np.concatenate([[0], np.cumsum(8 * sizes * valid)]).astype(np.int32)
        buffers = [pa.array(valid).buffers()[1], pa.py_buffer(ends), pa.py_buffer(values)]
        yield pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def _matrix(units: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(units), np.float64).reshape(len(units), -1)


def _nearest_centre(shared):
    """A column function from unit vectors to their nearest centre and its distance;
    vectors of a size without centres have the cell -1."""

    @F.arrow_udf("struct<cell: int, distance: double>")
    def nearest(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            units = column.to_pylist()
            sizes = np.array([len(u) for u in units])
            cell, distance = np.full(len(units), -1, np.int32), np.full(len(units), 2.0)
            for size in np.unique(sizes):
                found = [i for i, c in enumerate(shared.value) if len(c) == size]
                if found:
                    at = np.flatnonzero(sizes == size)
                    cosines = _matrix([units[i] for i in at]) @ _matrix([shared.value[i] for i in found]).T
                    cell[at] = np.array(found)[cosines.argmax(axis=1)]
                    distance[at] = np.sqrt(np.maximum(2 - 2 * cosines.max(axis=1), 0))
            yield pa.StructArray.from_arrays([pa.array(cell), pa.array(distance)], ["cell", "distance"])

    return nearest


def _plan_blocks(shared, min_cosine: float, block_nodes: int):
    """From the cells of one label (cell, nodes, radius): the blocks that a cell's nodes are
    dealt to, and all blocks that they have to meet."""

    def plan(cells: pa.Table) -> pa.Table:
        cells = cells.sort_by("cell")
        cell, nodes, radius = (cells[c].to_numpy() for c in ("cell", "nodes", "radius"))
        ends = np.cumsum(nodes)
        first, last = (ends - nodes) // block_nodes, (ends - 1) // block_nodes
        distance = np.zeros((len(cell), len(cell)))
        if cell[0] >= 0:
            centres = _matrix([shared.value[i] for i in cell])
            distance = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
        reach = np.sqrt(2 - 2 * min_cosine) + 1e-7
        near = distance <= radius[:, None] + radius + reach
        meets = [
            sorted({b for j in np.flatnonzero(row) for b in range(first[j], last[j] + 1)}) for row in near
        ]
        columns = {"first_block": first, "blocks": last - first + 1, "meets": pa.array(meets, pa.list_(pa.int64()))}
        for name, values in columns.items():
            cells = cells.append_column(name, pa.array(values))
        return cells

    return plan


def _link_blocks(min_cosine: float):
    """The links between two blocks, or within one: linked nodes with their numbers of
    links, each with the first node of its component."""

    def link(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        vectors = _matrix(rows["unit"].to_pylist())
        block = rows["block"].to_numpy()
        found = Links(vectors, rows["copies"].to_numpy(), min_cosine)
        low, high = rows["low"][0].as_py(), rows["high"][0].as_py()
        one = CoverTree(vectors, np.flatnonzero(block == low))
        found.between(one, one if low == high else CoverTree(vectors, np.flatnonzero(block == high)))
        linked = np.flatnonzero(found.counts)
        node = rows["node"]
        return pa.table(
            {
                "node": node.take(linked),
                "links": found.counts[linked],
                "leader": node.take(found.label[linked]),
            }
        )

    return link


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding, label).

    ``n_links`` is the number of other rows of its label with a cosine of ``min_cosine``
    or more; ``component_id`` the smallest ``vec_id`` that links lead to, its own included;
    ``kept`` marks the rows that have this id.  Rows without a label or a direction (null,
    empty, zero or non-finite vectors) and vectors of different sizes have no links.  A
    repeated row is one more vector.  A null id comes last in its component.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", F.col("label").cast("string"), unit_vectors("embedding").alias("unit"))
    comparable = F.col("label").isNotNull() & F.col("unit").isNotNull()
    label = F.encode("label", "utf-8")
    rows = rows.withColumn("digest", F.when(comparable, F.unhex(F.md5(F.concat("unit", label)))))
    rows = stored(rows, "vectors")

    nodes = rows.where("digest IS NOT NULL").groupBy("label", "digest").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.any_value("unit").alias("unit")
    )
    node = F.struct(F.col("id").isNull().alias("no_id"), F.coalesce("id", F.lit(0)).alias("id"), "digest")
    nodes = stored(nodes.select("label", "copies", "unit", node.cast(_NODE).alias("node")), "nodes")

    top = [bytes(r.unit) for r in nodes.orderBy("node.digest").limit(TOP_CENTRES).select("unit").collect()]
    centres = spark.sparkContext.broadcast(top)
    placed = nodes.withColumn("near", _nearest_centre(centres)("unit"))
    placed = placed.select("*", "near.*", F.length("unit").alias("size")).drop("near")
    placed = stored(placed, "placed")
    cells = placed.groupBy("label", "size", "cell").agg(
        F.count("*").alias("nodes"), F.max("distance").alias("radius")
    )
    schema = "label string, size int, cell int, nodes long, radius double, first_block long, blocks long, meets array<long>"
    plan = cells.groupBy("label", "size").applyInArrow(_plan_blocks(centres, min_cosine, block_nodes), schema)
    dealt = join_counted(placed, stored(plan, "cells"), ["label", "size", "cell"], "nodes")
    block = F.col("first_block") + F.pmod(F.xxhash64("node.digest"), "blocks")
    dealt = dealt.withColumn("block", block).withColumn("other", F.explode("meets"))
    dealt = dealt.select(
        "label", "size", "node", "copies", "unit", "block",
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    found = dealt.groupBy("label", "size", "low", "high").applyInArrow(
        _link_blocks(min_cosine), f"node {_NODE}, links long, leader {_NODE}"
    )
    found = stored(found, "linked")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select("node", "leader"))
    merged = nodes.select("node", "copies").join(links, "node", "left").join(joined, "node", "left")
    first = F.coalesce("label", "node")
    merged = merged.select(
        "node.digest",
        "copies",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.when(~first["no_id"], first["id"]).alias("component_id"),
    )
    merged = join_counted(rows.select("vec_id", "digest"), stored(merged, "merged"), ["digest"], "copies")
    alone = rows.where("digest IS NULL").select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    out = merged.select("vec_id", "n_links", "component_id").union(alone)
    return out.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def embedding_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links near copies among all embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
