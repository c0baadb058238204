"""Near-duplicate vectors by exact cosine, searched in rotated subspaces."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from marketstream.llm.components import connected_components
from marketstream.llm.texts import written

#: Dimensions of a subspace, and vectors compared at a time.
SUBSPACE, CHUNK = 16, 512


def rotation(dims: int) -> np.ndarray:
    """A fixed random rotation, which spreads a distance evenly over the subspaces."""
    return np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))[0]


def links_between(left: np.ndarray, right: np.ndarray, cosine: float) -> list[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of unit vectors with at least this cosine, in chunks of ``left``.

    Unit vectors with that cosine are at most sqrt(2 - 2 * cosine) apart.  So in
    one subspace at least, their squared distance is within the subspace's share
    of the square of that, a share in proportion to its dimensions.  Pairs close
    in any subspace are checked in full.
    """
    dims = left.shape[1]
    turn = rotation(dims)
    a, b = (left @ turn).astype(np.float32), (right @ turn).astype(np.float32)
    out = []
    for start in range(0, len(a), CHUNK):
        near = np.zeros((len(a[start:start + CHUNK]), len(b)), bool)
        for k in range(0, dims, SUBSPACE):
            x, y = a[start:start + CHUNK, k:k + SUBSPACE], b[:, k:k + SUBSPACE]
            budget = (2 - 2 * cosine) * x.shape[1] / dims + 1e-5
            near |= (x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T) <= budget
        rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        found = (left[start + rows] @ right[columns].T >= cosine) & near[np.ix_(rows, columns)]
        i, j = np.nonzero(found)
        out.append((start + rows[i], columns[j]))
    return out


def _roots(size: int, pairs: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest position that each position reaches by the pairs."""
    root = np.arange(size)
    while True:
        before = root.copy()
        for i, j in pairs:
            low = np.minimum(root[i], root[j])
            np.minimum.at(root, i, low)
            np.minimum.at(root, j, low)
        root = root[root]
        if (root == before).all():
            return root


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", cosine: float = 0.98, tile: int = 2048) -> DataFrame:
    """(id, n_links, component_id, kept) of every row of ``vectors``.

    Vectors of equal label and length are linked at a cosine of at least
    ``cosine``, in double precision.  Null, empty and zero vectors, those with
    null or non-finite components, and rows without label or id are linked with
    nothing.  component_id is the smallest id reachable by links (null without
    an id); its bearer is kept.

    Equal vectors are compared once.  The others of a label are dealt into tiles
    of about ``tile`` vectors, and each pair of tiles is one group of bounded
    size, so a label with a third of all rows is spread over many tasks.  A
    group returns link counts and one link per vector to its local component,
    not the pairs.  Work grows with the square of a label's distinct vectors.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("v"))
    fine = F.coalesce(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False)) \
        & F.coalesce(F.exists("v", lambda x: x != 0), F.lit(False))
    usable = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & fine)
    classes = written(usable.groupBy("label", "v").agg(F.min("id").alias("head"), F.count("*").alias("copies")))
    tiles = classes.groupBy("label", F.size("v").alias("dims")).agg(F.ceil(F.count("*") / tile).cast("int").alias("tiles"))
    dealt = classes.withColumn("dims", F.size("v")).join(tiles, ["label", "dims"]) \
        .withColumn("own", F.pmod(F.xxhash64("v"), F.col("tiles")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))) \
        .select("label", "dims", F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"),
                "own", "head", "copies", "v")

    def of_group(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("head", kind="stable")
        unit = np.stack(group["v"].to_numpy()).astype(np.float64)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        heads, copies, own = (group[c].to_numpy() for c in ("head", "copies", "own"))
        one, two = group["one"].iloc[0], group["two"].iloc[0]
        left, right = np.flatnonzero(own == one), np.flatnonzero(own == two)
        pairs = [(left[i], right[j]) for i, j in links_between(unit[left], unit[right], cosine)]
        links = np.zeros(len(group), np.int64)
        for i, j in pairs:
            other = i != j
            np.add.at(links, i[other], copies[j[other]])
            if one != two:
                np.add.at(links, j, copies[i])
        return pd.DataFrame({"head": heads, "links": links, "root": heads[_roots(len(group), pairs)]}).query("links > 0")

    kind = rows.schema["id"].dataType.simpleString()
    found = written(dealt.groupBy("label", "dims", "one", "two").applyInPandas(
        of_group, f"head {kind}, links long, root {kind}"))
    counts = found.groupBy("head").agg(F.sum("links").alias("links"))
    # The class of each row; a class is known by its vector, as its head may bear several.
    member = usable.join(classes.hint("rebalance"), ["label", "v"]).select("id", "head", "copies")
    per_id = member.join(counts, "head", "left").groupBy("id") \
        .agg(F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    components = connected_components(
        found.select(F.col("root").alias("a"), F.col("head").alias("b"))
        .union(member.where("id <> head").select(F.col("head").alias("a"), F.col("id").alias("b"))))
    return rows.select("id").join(per_id, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left") \
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
                F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
