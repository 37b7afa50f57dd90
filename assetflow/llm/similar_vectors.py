"""Exact pairs of similar vectors within a label, by dual traversal of cover trees.

Vectors are gathered in blocks around centres. A block is also visited by every vector
that the block's covering radius leaves within reach, so all links of a vector are found
in its own block. In a task both sides are arranged as cover trees, whose levels halve
the radius; a pair of nodes is left out where the distance of their centres exceeds both
radii and the threshold together. Only counts and a spanning set of links leave a task,
never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from assetflow.llm.components import connected_components
from assetflow.session import materialize

COSINE = 0.98
BLOCK_VECTORS = 2000

#: Most centres that reach the driver and the tasks, whatever the table's size.
MOST_CENTRES = 4096

#: Node pairs of at most this many vector pairs are compared directly.
DIRECT = 1 << 18

#: So many centres are compared with others in one matrix product.
CENTRES_AT_ONCE = 128

#: How far a distance computed from a product of unit vectors may be off.
ROUNDING = 1e-7


@dataclass
class Node:
    """A centre (row number), the radius that covers its members, and the reach of its level."""

    centre: int
    radius: float
    members: np.ndarray
    reach: float

    def children(self, vectors: np.ndarray) -> list[Node]:
        """Nodes of half the reach; the first keeps this node's centre, as levels are nested.

        Each further centre is a member that no centre before it covers. The distances of
        several possible centres are computed at once.
        """
        reach = self.reach / 2
        left = np.concatenate([[self.centre], self.members[self.members != self.centre]])
        found = []
        while len(left):
            away = distances(vectors[left], vectors[left[:CENTRES_AT_ONCE]])
            near = away <= reach
            near[np.arange(near.shape[1]), np.arange(near.shape[1])] = True
            chosen = []
            for i in range(near.shape[1]):
                if not near[i, chosen].any():
                    chosen.append(i)
            first = near[:, chosen].argmax(axis=1)
            covered = near[:, chosen].any(axis=1)
            rows = np.flatnonzero(covered)
            rows = rows[np.argsort(first[rows], kind="stable")]
            for i, own in zip(chosen, np.split(rows, np.cumsum(np.bincount(first[rows], minlength=len(chosen)))[:-1])):
                found.append(Node(int(left[i]), float(away[own, i].max()), left[own], reach))
            left = left[~covered]
        return found


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The distance of every unit vector of ``a`` to every one of ``b``, to about ``ROUNDING``."""
    return np.sqrt(np.maximum(0, 2 - 2 * a @ b.T))


def root(vectors: np.ndarray) -> Node:
    """The top of the cover tree of unit vectors."""
    return Node(0, float(distances(vectors, vectors[:1]).max()), np.arange(len(vectors)), 2.0)


def similar_pairs(a: np.ndarray, b: np.ndarray, cosine: float):
    """Yields arrays of row numbers of unit vectors ``a`` and ``b`` with at least that cosine.

    Cosines come from matrix products. Where one is as good as equal to the limit, it is
    computed again for the pair alone, so no link depends on which other vectors are near.
    """
    if not len(a) or not len(b):
        return
    limit = np.sqrt(max(0.0, 2 - 2 * cosine)) + 3 * ROUNDING
    waiting = [([root(a)], [root(b)])]
    while waiting:
        left, right = waiting.pop()
        radii = np.array([n.radius for n in right])
        centres = b[[n.centre for n in right]]
        below = {}
        for start in range(0, len(left), CENTRES_AT_ONCE):
            nodes = left[start : start + CENTRES_AT_ONCE]
            away = distances(a[[n.centre for n in nodes]], centres)
            for node, row in zip(nodes, away):
                close = np.flatnonzero(row <= node.radius + radii + limit)
                if not len(close):
                    continue
                others = np.concatenate([right[i].members for i in close])
                if len(node.members) * len(others) <= DIRECT or node.reach < 1e-3:
                    for first in range(0, len(node.members), max(1, DIRECT // len(others))):
                        own = node.members[first : first + max(1, DIRECT // len(others))]
                        product = a[own] @ b[others].T
                        i, j = np.nonzero(np.abs(product - cosine) < 1e-9)
                        product[i, j] = np.einsum("id,id->i", a[own[i]], b[others[j]])
                        i, j = np.nonzero(product >= cosine)
                        yield own[i], others[j]
                else:
                    for i in close:
                        if i not in below:
                            below[i] = right[i].children(b)
                    waiting.append((node.children(a), [c for i in close for c in below[i]]))


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Component labels (row numbers) after joining rows ``a`` and ``b`` pair by pair."""
    while (differ := labels[a] != labels[b]).any():
        a, b = a[differ], b[differ]
        low = np.minimum(labels[a], labels[b])
        high = np.maximum(labels[a], labels[b])
        np.minimum.at(labels, high, low)
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def _link_block(rows: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of a block's own vectors: a count for each, and a spanning set."""
    rows = rows.sort_values(["home", "id"], ascending=[False, True], ignore_index=True)
    vectors = np.stack(rows["unit"].to_numpy())
    ids, copies, own = rows["id"].to_numpy(), rows["copies"].to_numpy(), int(rows["home"].sum())
    links, labels = copies[:own] - 1, np.arange(len(rows))
    for i, j in similar_pairs(vectors[:own], vectors, cosine):
        other = i != j
        links = links + np.bincount(i[other], copies[j[other]], own).astype(np.int64)
        labels = merge_labels(labels, i[other], j[other])
    counted = pd.DataFrame({"id": ids[:own], "other": ids[labels[:own]], "links": links})
    visitors = np.flatnonzero(labels[own:] != np.arange(own, len(rows))) + own
    return pd.concat([counted, pd.DataFrame({"id": ids[visitors], "other": ids[labels[visitors]], "links": -1})])


def link_vectors(vectors: DataFrame, cosine: float = COSINE, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Links and components of vectors with equal labels and at least that cosine.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are ignored.
    Vectors that are null or zero or hold a null or a non-finite number, and those
    without a label, link with nothing, and so do vectors of different lengths. Equal
    vectors are one class, counted as often as they occur. Returns ``vec_id``, ``n_links``, ``component_id`` and ``kept``.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x * x))
    sound = F.forall("numbers", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    of_size = F.concat_ws(" ", F.size("numbers"), F.col("label").cast("string"))
    usable = (
        vectors.select("vec_id", "label", numbers.alias("numbers")).where(sound & F.col("label").isNotNull())
        .withColumn("length", length).where("length > 0")
        .select("vec_id", of_size.alias("label"), F.transform("numbers", lambda x: x / F.col("length")).alias("unit"))
    )
    classes = materialize(usable.groupBy("label", "unit").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "vectors")
    share = max(block_vectors, -(-classes.count() // MOST_CENTRES))
    chosen = classes.where(F.pmod(F.xxhash64("id"), F.lit(share)) == 0).orderBy(F.xxhash64("id", "label")).limit(MOST_CENTRES)
    first = classes.groupBy("label").agg(F.min_by("unit", "id").alias("unit")).limit(MOST_CENTRES)
    centres = {}
    for label, unit in [tuple(r) for r in first.collect()] + [tuple(r) for r in chosen.select("label", "unit").collect()]:
        centres.setdefault(label, []).append(unit)
    shared = vectors.sparkSession.sparkContext.broadcast({k: np.array(v) for k, v in centres.items()})

    def place(batches):
        for batch in batches:
            for label, group in batch.groupby("label"):
                there = shared.value.get(label)
                units = np.stack(group["unit"].to_numpy())
                away = distances(units, there) if there is not None else np.zeros((len(units), 1))
                yield group.assign(centre=away.argmin(axis=1), away=list(away))

    schema = StructType(classes.schema.fields + [StructField("centre", IntegerType()), StructField("away", ArrayType(DoubleType()))])
    placed = materialize(classes.mapInPandas(place, schema), "placed")
    radii = placed.groupBy("label", "centre").agg(F.max(F.col("away")[F.col("centre")]).alias("radius")).withColumnsRenamed({"label": "of_label", "centre": "block"})
    limit = float(np.sqrt(2 - 2 * cosine)) + 1e-6
    rows = placed.join(F.broadcast(radii), F.col("label") == F.col("of_label")).where(F.element_at("away", F.col("block") + 1) <= F.col("radius") + limit)
    found = materialize(
        rows.select("label", "block", "id", "copies", "unit", (F.col("centre") == F.col("block")).alias("home"))
        .groupBy("label", "block").applyInPandas(lambda group: _link_block(group, cosine), "id long, other long, links long"),
        "links",
    )
    roots = connected_components(found.select("id", "other"))
    settled = found.where("links >= 0").select("id", "links").join(roots, F.col("id") == F.col("node"), "left")
    by_class = classes.select("label", "unit", "id").join(settled.select("id", "links", "root"), "id")
    members = usable.join(by_class, ["label", "unit"]).select(F.col("vec_id").alias("member"), "links", F.coalesce("root", "id").alias("root"))
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and components of all rows of the embeddings table."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
