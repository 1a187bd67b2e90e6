"""Embedding near-duplicates: a pivot-permutation index with exact verification."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from .components import connected_components
from .tables import TEXTS_AT_ONCE, lookup, map_chunks, read_table, stored

# A vector is described by its nearest pivots, so many of them.
NEAREST = 12
# Pivots that two vectors must share to be compared, or all where there are fewer.
SHARED = 3
# More vectors get more pivots, between these numbers, which keeps the inverted lists short.
FEWEST_PIVOTS, MOST_PIVOTS = 128, 8192
# Vectors of which one task counts the shared pivots; longer inverted lists are split.
BLOCK = 2_000
# A list of more blocks than this is split by the next shared pivot, as long as there is one.
MOST_PIECES = 12
# Pairs whose cosine is computed at once.
PAIRS_AT_ONCE = 100_000


def choose_pivots(vectors: DataFrame, count: int) -> tuple[np.ndarray, np.ndarray]:
    """A centre, and up to `count` unit vectors that stand apart as seen from it.

    They come from a sample of at most eight times as many rows, and from random
    directions where the sample has too few.  Random directions order near vectors
    alike however densely the table lies.  The centre is the sample's mean, moved to
    at most half a unit from zero: that spreads vectors that all point one way, and
    still no unit vector is so near to it that similar ones look different.  Pivots
    that are near to many rows of the sample come last.
    """
    size = 8 * count
    # Twice the wanted share of all hashes, so that few more rows than the sample leave their tasks.
    share = min(1.0, 2 * size / max(1, vectors.count()))
    drawn = vectors.where(F.xxhash64("id") <= int(share * (2**64 - 1)) - 2**63) if share < 1 else vectors
    sample = drawn.orderBy(F.xxhash64("id"), "id").limit(size).select("vector").toArrow()["vector"]
    lengths = pc.list_value_length(sample)
    seen = _units(sample.to_numpy(), pc.max(lengths).as_py() or 0)
    centre = seen.sum(axis=0) / max(1, len(seen))
    centre *= min(1.0, 0.5 / max(np.linalg.norm(centre), 1e-9))
    seen -= centre
    chosen, filled = np.zeros((count, len(centre))), 0
    for one in itertools.chain(seen, _directions(size if len(seen) else 0, len(centre))):
        if filled == count:
            break
        one = one / np.linalg.norm(one)
        if not filled or (chosen[:filled] @ one).max() < 0.7:
            chosen[filled] = one
            filled += 1
    chosen = chosen[:filled]
    common = np.zeros(filled, dtype=np.int64)
    for start in range(0, len(seen), TEXTS_AT_ONCE):
        common += np.bincount(_nearest(seen[start:start + TEXTS_AT_ONCE], chosen).ravel(), minlength=filled)
    return centre, chosen[np.argsort(common, kind="stable")]


def _directions(count: int, size: int) -> Iterator[np.ndarray]:
    """`count` random vectors, always the same ones."""
    random = np.random.default_rng(0)
    for _ in range(count):
        yield random.normal(size=size)


def _nearest(seen: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The numbers of the NEAREST pivots of every row, nearest first."""
    return np.argsort(-(seen @ pivots.T), axis=1, kind="stable")[:, :NEAREST]


def _units(vectors, size: int) -> np.ndarray:
    """The vectors at length 1, filled up with zeros or cut to `size` components."""
    matrix = np.zeros((len(vectors), size))
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector[:size]
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


class _Describe:
    """The nearest pivots of every vector, ascending."""

    def __init__(self, pivots):
        self.pivots = pivots

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        centre, pivots = self.pivots.value
        nearest = _nearest(_units(rows["vector"], len(centre)) - centre, pivots)
        return rows | {"pivots": np.sort(nearest, axis=1).tolist()}


def near_duplicate_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label", similarity: float = 0.98) -> DataFrame:
    """Link vectors of the same label whose cosine is at least `similarity`.

    Returns per row `id_col`, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id that links reach) and ``kept`` (the row is that
    one).  Two vectors are compared when they share SHARED of their NEAREST pivots,
    so a link can be missed, but none is made below `similarity`.

    Vectors that are null, empty, zero or hold a null or non-finite component link
    with nothing, nor do rows without a label; vectors of different lengths aren't
    compared.  Equal vectors are compared once and count as often as they occur.
    """
    spark = table.sparkSession
    ship_package(spark)
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                        F.col(vector_col).cast("array<double>").alias("vector"))
    sound = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    sound = F.coalesce(sound, F.lit(False))
    same = ["label", "vector"]
    groups = stored(rows.where(sound).groupBy(*same).agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    n = groups.count()
    centre, pivots = choose_pivots(groups, int(np.clip(n * NEAREST // BLOCK, FEWEST_PIVOTS, MOST_PIVOTS)))
    described = stored(map_chunks(
        groups.withColumn("label", F.struct("label", F.size("vector")).cast("string")),
        _Describe(spark.sparkContext.broadcast((centre, pivots))),
        "label string, vector array<double>, id long, copies long, pivots array<int>"), "vector-pivots")
    cells = _inverted_lists(described, min(NEAREST, len(pivots)))

    def verify(block: pa.Table) -> pa.Table:
        return _verified(block, similarity)

    found = stored(cells.groupBy("label", "key", "cell").applyInArrow(
        verify, "id long, links long, smallest long"), "vector-links")

    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = connected_components(found, "id", "smallest")
    linked = (groups.join(links, "id", "left").join(component, "id", "left").select(
        *same, F.col("copies") - 1 + F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"))).toDF(*same, "n_links", "component_id")
    return (rows.where(sound).join(linked, same).select("id", "n_links", "component_id")
            .unionByName(rows.where(~sound).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id")))
            .select(F.col("id").alias(id_col), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept")))


def _inverted_lists(described: DataFrame, nearest: int) -> DataFrame:
    """Every vector in each block (`key`, `cell`) where it may meet others that share enough pivots.

    `key` is the first pivot that such vectors share.  The last pivots of a vector need no
    list, since too few others follow them; these are the commonest ones.  A long list is
    split by the second pivot shared, and so on.  What is still long is cut into pieces,
    and each meets itself and the others.
    """
    needed = max(1, min(SHARED, nearest))
    rows, blocks = described.withColumn("key", F.array().cast("array<int>")), None
    for depth in range(needed):
        later = F.filter(F.slice("pivots", 1, nearest - needed + depth + 1),
                         lambda p: (F.size("key") == 0) | (p > F.try_element_at("key", F.lit(-1))))
        rows = rows.withColumn("key", F.explode(F.transform(later, lambda p: F.concat("key", F.array(p)))))
        sizes = stored(rows.groupBy("label", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("pieces"), F.count("*").alias("size"))
                       .where("size > 1").drop("size"), "vector-lists")
        split = F.lit(depth + 1 < needed) & (F.col("pieces") > MOST_PIECES)
        whole = rows.join(lookup(sizes.where(~split)), ["label", "key"])
        blocks = blocks.unionByName(whole) if blocks else whole
        if sizes.where(split).isEmpty():
            break
        rows = rows.join(lookup(sizes.where(split).drop("pieces")), ["label", "key"])
    return blocks.withColumn("piece", F.pmod(F.xxhash64("id"), "pieces").cast("int")).withColumn(
        "cell", F.explode(F.transform(F.sequence(F.lit(0), F.col("pieces") - 1), lambda other: F.struct(
            F.least(other, "piece").alias("a"), F.greatest(other, "piece").alias("b")))))


def _verified(table: pa.Table, similarity: float) -> pa.Table:
    """Link the vectors of one piece of an inverted list with those of another, or with each other.

    The pivots that two vectors share are counted first, and only pairs with enough of
    them are compared.  A pair belongs to the list of the first pivots that both vectors
    have, so it is counted once.
    """
    key, cell = np.array(table["key"][0].as_py()), table["cell"][0].as_py()
    ids, copies, piece = (table[c].to_numpy() for c in ("id", "copies", "piece"))
    unit = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    pivots = table["pivots"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    left, right = np.flatnonzero(piece == cell["a"]), np.flatnonzero(piece == cell["b"])
    a, b = np.nonzero(_shared_pivots(pivots, left, right) >= min(SHARED, pivots.shape[1]))
    a, b = left[a], right[b]
    if cell["a"] == cell["b"]:
        a, b = a[a < b], b[a < b]
    near = np.zeros(len(a), dtype=bool)
    for start in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(start, start + PAIRS_AT_ONCE)
        near[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]]) >= similarity
        found = start + np.flatnonzero(near[part])
        near[found] = _belongs(pivots[a[found]], pivots[b[found]], key)
    a, b = a[near], b[near]
    links, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
    np.add.at(links, a, copies[b])
    np.add.at(links, b, copies[a])
    while len(a):
        smallest = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, smallest)
        np.minimum.at(label, b, smallest)
        if (before == label).all():
            break
    kept = links > 0
    return pa.table({"id": ids[kept], "links": links[kept], "smallest": label[kept]})


def _shared_pivots(pivots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many pivots each row of `left` shares with each row of `right`."""
    used, place = np.unique(pivots, return_inverse=True)
    has = np.zeros((len(pivots), len(used)), dtype=np.float32)
    has[np.arange(len(pivots))[:, None], place.reshape(pivots.shape)] = 1
    return has[left] @ has[right].T


def _belongs(ours: np.ndarray, theirs: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Whether `key` holds the first pivots that the rows share; all are ascending."""
    both = (ours[:, :, None] == theirs[:, None, :]).any(axis=2)
    first = np.sort(np.where(both, ours, np.iinfo(np.int32).max), axis=1)[:, :len(key)]
    return (first == key).all(axis=1)


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicates among all embeddings of the same label, at a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings"))
