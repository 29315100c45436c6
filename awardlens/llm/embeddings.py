"""Near-duplicate embeddings: exact pairs above a cosine threshold by traversing two cover trees at once.

On unit vectors a cosine threshold is a distance. Vectors are divided into blocks around centres, and every
two blocks of the same label that may hold a pair go to one task. There each block becomes a cover tree:
levels of nested nodes whose radii halve. Two nodes are compared by the distance of their centres. Too far
apart for their covering radii, nothing below them is looked at; so close that everything below them must be
linked, the links are counted without being listed. Only what lies between is opened further, down to the
single vectors, where the cosine decides.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from awardlens.llm.common import read_table, stage
from awardlens.llm.links import components

COSINE = 0.98
BLOCK_VECTORS = 2048
# Distances are trusted to this much; anything nearer to a bound is opened further.
_ROUNDING = 1e-7


@dataclass
class Node:
    """A node of a cover tree: its children's centres and covering radii, and the vectors below each child."""

    centres: np.ndarray
    radii: np.ndarray
    members: list[np.ndarray]
    children: list  # Node, or None for a single vector


def cover_tree(vectors: np.ndarray, members: np.ndarray, radius: float = 1.0) -> Node:
    """The tree over ``vectors[members]``.

    Children's centres are at least ``radius`` apart and cover every member within it. A child with several
    members is divided again at half of the distance that it really covers.
    """
    centres, groups, reach, left = [], [], [], members
    while len(left):
        distance = np.sqrt(((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1))
        near = distance < radius
        near[0] = True
        centres.append(left[0])
        groups.append(left[near])
        reach.append(distance[near].max())
        left = left[~near]
    # A group without any extent is not divided by distance: its next level is the single vectors.
    children = [
        None if len(g) == 1 else cover_tree(vectors, g, r / 2 if r > _ROUNDING else 0.0) for g, r in zip(groups, reach)
    ]
    return Node(vectors[centres], np.array(reach), groups, children)


def _opened(node: Node, child: int) -> Node:
    """The child's node; a single vector stays a node of its own."""
    if node.children[child] is not None:
        return node.children[child]
    return Node(node.centres[child : child + 1], node.radii[child : child + 1], [node.members[child]], [None])


def _roots(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row and column of a link matrix, the smallest row it is connected to (or their number: none)."""
    none = len(linked)
    rows = np.where(linked.any(axis=1), np.arange(none), none)
    while True:
        columns = np.where(linked, rows[:, None], none).min(axis=0)
        again = np.where(linked, columns[None, :], none).min(axis=1)
        if (again == rows).all():
            return rows, columns
        rows = again


def count_links(
    x: np.ndarray, y: np.ndarray | None, weight_x: np.ndarray, weight_y: np.ndarray | None, cosine: float
) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, int]]]:
    """Links between the unit vectors ``x`` and ``y``, or within ``x`` if ``y`` is None.

    Returns the summed weight of every vector's partners (within ``x``, its own weight too) for both sides,
    and groups of connected vectors, each with one of its members. There, the vectors of ``y`` are numbered
    after those of ``x``.
    """
    far = math.sqrt(2 - 2 * cosine)
    tree_x = cover_tree(x, np.arange(len(x)))
    same = y is None
    tree_y, weight_y, after = (tree_x, weight_x, 0) if same else (cover_tree(y, np.arange(len(y))), weight_y, len(x))
    count_x, count_y = np.zeros(len(x), dtype="int64"), np.zeros(len(weight_y), dtype="int64")
    groups, stack = [], [(tree_x, tree_y)]
    while stack:
        a, b = stack.pop()
        cosines = a.centres @ b.centres.T
        distance = np.sqrt(np.maximum(0, 2 - 2 * cosines))
        reach = a.radii[:, None] + b.radii[None, :]
        single = np.array([c is None for c in a.children])[:, None] & np.array([c is None for c in b.children])[None, :]
        linked = single & (cosines >= cosine)
        if linked.any():
            rows, columns = np.array([m[0] for m in a.members]), np.array([m[0] for m in b.members])
            count_x[rows] += linked @ weight_y[columns]
            count_y[columns] += linked.T @ weight_x[rows]
            root_of_rows, root_of_columns = _roots(linked)
            for root in np.unique(root_of_rows[root_of_rows < len(rows)]):
                connected = [rows[root_of_rows == root], after + columns[root_of_columns == root]]
                if len(connected[0]) > 1 or len(connected[1]) > 1 or connected[0][0] != connected[1][0]:
                    groups.append((np.concatenate(connected), int(rows[root])))
        within = ~single & (distance + reach <= far - _ROUNDING)
        for i, j in zip(*np.nonzero(within)):
            left, right = a.members[i], b.members[j]
            count_x[left] += weight_y[right].sum()
            count_y[right] += weight_x[left].sum()
            groups.append((np.concatenate([left, after + right]), int(left[0])))
        for i, j in zip(*np.nonzero(~single & ~within & (distance - reach <= far + _ROUNDING))):
            stack.append((_opened(a, i), _opened(b, j)))
    return count_x, count_y, groups


def _unit_vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors scaled to length 1 in double precision; NULL for those that link with nothing."""
    for batch in batches:
        units = []
        for vec_id, label, vector in zip(batch["_id"], batch["_label"], batch["_vector"]):
            unit = None
            if not pd.isna(vec_id) and not pd.isna(label) and vector is not None:
                values = np.array([np.nan if v is None else v for v in vector], dtype="float64")
                largest = np.abs(values).max() if len(values) else 0
                if np.isfinite(largest) and largest > 0:
                    values = values / largest
                    unit = (values / np.linalg.norm(values)).tobytes()
            units.append(unit)
        yield pd.DataFrame({"_id": batch["_id"].astype("Int64"), "_label": batch["_label"], "_unit": units})


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(map(bytes, units)), dtype="float64").reshape(len(units), -1)


def _nearest_centre(centres: dict[tuple, tuple[int, np.ndarray]]) -> callable:
    """Adds each vector's nearest centre of its label and length, and the distance to it."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, rows in batch.groupby([batch["_label"], batch["_unit"].map(len)]):
                first, own = centres[key]
                cosines = _matrix(rows["_unit"]) @ own.T
                best = cosines.argmax(axis=1)
                distance = np.sqrt(np.maximum(0, 2 - 2 * cosines[np.arange(len(rows)), best]))
                yield rows.assign(_centre=first + best, _distance=distance)

    return assign


def _least_connected(edges: np.ndarray) -> np.ndarray:
    """For each node of ``edges`` (rows of two nodes) but the least of its component, the node and that least one."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(-1, 2).T
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        least = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        while (root[root] != root).any():
            root = root[root]
    return np.column_stack([nodes, nodes[root]])[root != np.arange(len(nodes))]


def _count_block_pair(cosine: float) -> callable:
    """Links of one pair of blocks: rows of (vector, partners' weight) and of (vector, least connected vector)."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["_side", "_rep"])
        left, right = rows[rows["_side"] == 0], rows[rows["_side"] == 1]
        ids = rows["_rep"].to_numpy()
        x, weight_x = _matrix(left["_unit"]), left["_weight"].to_numpy()
        if len(right):
            count_x, count_y, groups = count_links(x, _matrix(right["_unit"]), weight_x, right["_weight"].to_numpy(), cosine)
            counts = np.concatenate([count_x, count_y])
        else:
            counts, _, groups = count_links(x, None, weight_x, None, cosine)
            counts = counts - 1
        tied = [np.column_stack([ids[g], np.full(len(g), ids[root])]) for g, root in groups]
        edges = _least_connected(np.concatenate([*tied, np.empty((0, 2), dtype="int64")]))
        linked = counts > 0
        return pd.concat(
            [
                pd.DataFrame({"a": ids[linked], "b": ids[linked], "n": counts[linked]}),
                pd.DataFrame({"a": edges[:, 0], "b": edges[:, 1], "n": 0}),
            ]
        )

    return count


def near_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cosine: float = COSINE,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors of the same label and length are linked when their cosine in double precision is at least
    ``cosine``. ``n_links`` counts a vector's partners, ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the vector that has it. A vector that is NULL, empty or zero, or has a NULL or
    non-finite component, and one without id or label, is linked with nothing.

    Equal vectors are compared once. The centres of the blocks, about the square root of the number of
    vectors or fewer, are held on the driver.
    """
    raw = embeddings.select(
        F.col(id_column).cast("long").alias("_id"),
        F.col(label_column).cast("string").alias("_label"),
        F.col(vector_column).alias("_vector"),
    )
    rows = stage(
        raw.mapInPandas(_unit_vectors, "_id long, _label string, _unit binary").withColumn(
            "_key", F.when(F.col("_unit").isNotNull(), F.sha2(F.concat(F.col("_unit"), F.col("_label").cast("binary")), 256))
        ),
        "unit-vectors",
    )
    classes = stage(
        rows.where("_key IS NOT NULL")
        .groupBy("_key")
        .agg(F.min("_id").alias("_rep"), F.count(F.lit(1)).alias("_weight"), F.first("_label").alias("_label"), F.first("_unit").alias("_unit")),
        "vector-classes",
    )
    kinds = classes.groupBy("_label", F.length("_unit").alias("_l")).agg(F.count(F.lit(1)).alias("_n")).collect()
    block_vectors = max(block_vectors, math.isqrt(sum(k["_n"] for k in kinds)))
    spark, links = embeddings.sparkSession, None
    if kinds:
        centres, first = {}, 0
        for k in kinds:
            own = (
                classes.where((F.col("_label") == k["_label"]) & (F.length("_unit") == k["_l"]))
                .orderBy("_key")
                .limit(-(-k["_n"] // block_vectors))
                .select("_unit")
                .toPandas()
            )
            centres[k["_label"], k["_l"]] = (first, _matrix(own["_unit"]))
            first += len(own)
        fields = "_key string, _rep long, _weight long, _label string, _unit binary, _centre long, _distance double"
        placed = stage(classes.mapInPandas(_nearest_centre(centres), fields), "vector-blocks")
        # A centre with too many vectors around it gets several blocks.
        sizes = placed.groupBy("_centre").agg(F.count(F.lit(1)).alias("_n"), F.max("_distance").alias("_reach")).toPandas()
        sizes["_blocks"] = -(-sizes["_n"] // block_vectors)
        pairs = _block_pairs(sizes, centres, math.sqrt(2 - 2 * cosine))
        sides = [(i, p, 0) for p, (i, j) in enumerate(pairs)] + [(j, p, 1) for p, (i, j) in enumerate(pairs) if i != j]
        parts = spark.createDataFrame([(c, s, p, side) for (c, s), p, side in sides], "_centre long, _part long, _pair long, _side int")
        blocks = spark.createDataFrame(sizes[["_centre", "_blocks"]])
        found = stage(
            placed.join(blocks, "_centre")
            .withColumn("_part", F.pmod(F.xxhash64("_key"), "_blocks"))
            .join(parts, ["_centre", "_part"])
            .select("_pair", "_side", "_rep", "_weight", "_unit")
            .groupBy("_pair")
            .applyInPandas(_count_block_pair(cosine), "a long, b long, n long"),
            "vector-links",
        )
        named = components(found.where("a <> b")).withColumnsRenamed({"node": "_rep", "component": "_component"})
        counts = found.where("a = b").groupBy(F.col("a").alias("_rep")).agg(F.sum("n").alias("_links"))
        links = classes.select("_key", "_rep").join(counts, "_rep", "left").join(named, "_rep", "left")
    else:
        links = classes.select("_key", "_rep", F.lit(0).alias("_links"), F.col("_rep").alias("_component"))
    component = F.coalesce("_component", "_rep", "_id")
    return rows.join(links, "_key", "left").select(
        F.col("_id").alias(id_column),
        F.coalesce("_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("_id").eqNullSafe(component).alias("kept"),
    )


def _block_pairs(sizes: pd.DataFrame, centres: dict, far: float) -> list[tuple[tuple, tuple]]:
    """Pairs of blocks, each (centre, part), that may hold vectors no further apart than ``far``."""
    reach, parts = (dict(zip(sizes["_centre"], sizes[c])) for c in ("_reach", "_blocks"))
    pairs = []
    for first, own in centres.values():
        distance = np.sqrt(np.maximum(0, 2 - 2 * own @ own.T))
        held = [c for c in range(len(own)) if first + c in parts]
        for c in held:
            for d in held:
                a, b = first + c, first + d
                if c <= d and distance[c, d] - reach[a] - reach[b] <= far + _ROUNDING:
                    pairs += [((a, i), (b, j)) for i in range(parts[a]) for j in range(parts[b]) if a != b or i <= j]
    return pairs


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of the stored embeddings with a cosine of at least 0.98."""
    return near_vectors(read_table(spark, folder, "embeddings"))
