"""Near-duplicate documents: an exact Jaccard join of word n-gram sets with prefix trees."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import ship_package
from .components import connected_components
from .prefix_tree import linked_labels
from .tables import lookup, map_chunks, read_table, stored

# n-grams that are known to be frequent come last in the global order.  So many of
# them fit a task's memory (8 bytes each); the others are ordered by their hash.
FREQUENT_TABLE = 1_000_000
# How often a chunk of documents must hold an n-gram for it to count as frequent.
FREQUENT_IN_CHUNK = 4
# Sets and n-grams that one task compares at once; larger blocks are split.
BLOCK_SETS = 2_000
BLOCK_NGRAMS = 4_000_000

# Two similar sets share at least one in so many of their n-grams among the first ones that are exchanged.
SHARED_SHARE = 20

_LAST = np.uint64(1 << 63)


def ngram_hashes(text: str | None, size: int) -> np.ndarray:
    """The distinct word n-grams of a text as ascending 63-bit hashes.

    Words are the runs of anything but ASCII white space; A-Z count as lower case.
    A text with fewer words than `size` has its whole sequence as one n-gram, a text
    without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, dtype=np.uint64)
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words)) >> 1], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), dtype=np.uint64, count=len(words))
    grams = hashes[size - 1:].copy()
    for back in range(1, size):
        grams *= np.uint64(0x9E3779B97F4A7C15)
        grams += hashes[size - 1 - back:len(hashes) - back]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    grams >>= np.uint64(1)
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Group documents that are linked by a Jaccard similarity of at least `percent` / 100.

    Returns one row per document: `id_col`, ``n_shingles`` (distinct n-grams) and
    ``component_id``, the smallest id that links reach.  No link is lost:

    1. Documents with equal sets become one set.
    2. All sets are ordered alike, frequent n-grams last.  Two similar sets share some
       n-grams among their first ones, so only those are exchanged, and only sets that
       have enough of them in common with others go on.
    3. Each set meets the sets it shares most of them with; a prefix tree finds the
       links in such a block.  That joins most groups of copies.
    4. Where an n-gram still occurs in different groups, all its sets meet, so that
       each pair of different groups which may be linked is compared.

    Blocks are split at a fixed size, so a group of any size is spread over tasks.
    Null or empty texts have no n-grams and link with nothing, nor do documents
    without an id, whose component is null; repeated ids are returned as they come,
    each with the set of its own text.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    scan = stored(map_chunks(docs, _SetScan(size), "id long, n long, set_key long, gram long, seen int"), "ngram-sets")
    classes = scan.where("gram is null").select("id", "n", "set_key")
    linkable = F.col("id").isNotNull() & (F.col("n") > 0)
    frequent = np.sort(np.array(
        scan.where("gram is not null").groupBy("gram").agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "gram").limit(FREQUENT_TABLE).select("gram").toPandas()["gram"], dtype=np.uint64))
    sets = classes.where(linkable).groupBy("set_key").agg(F.min("id").alias("id"), F.first("n").alias("n"))

    shared = _shared_ngrams(docs, size, percent, frequent, classes.count())
    members = stored(shared.groupBy("set_key").count().join(sets, "set_key").where(F.col("count") >= _needed(percent))
                     .select("id", "set_key", "n"), "ngram-members")
    bodies = stored(map_chunks(docs.join(lookup(members), "id"), _SetBodies(size), "set_key long, n long, grams binary"), "ngram-bodies")
    shared = shared.join(lookup(members.select("set_key")), "set_key", "left_semi")
    leaders = (shared.groupBy("gram").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("other"))
               .where("leader <> other").select("gram", "leader"))
    shared = stored(shared.join(leaders, "gram"), "ngram-shared")

    meets = (shared.groupBy("set_key", "leader").count()
             .groupBy("set_key").agg(F.max_by("leader", F.struct("count", "leader")).alias("block")))
    first = _linked(bodies, _spread(meets, bodies), percent)
    groups = stored(connected_components(first, "set_key", "label"), "first-groups")
    later = _linked(bodies, _remaining(shared, groups, bodies, percent), percent)
    groups = connected_components(first.unionByName(later), "set_key", "label")

    component = (classes.where(linkable)
                 .join(groups.withColumnRenamed("id", "set_key"), "set_key", "left")
                 .withColumn("component", F.coalesce("component", "set_key")))
    smallest = component.groupBy("component").agg(F.min("id").alias("component_id"))
    return (component.join(smallest, "component").select("id", "n", "component_id")
            .unionByName(classes.where(~linkable).select("id", "n", F.col("id").alias("component_id")))
            .withColumnsRenamed({"id": id_col, "n": "n_shingles"}))


class _SetScan:
    """Size and identity of every document's set, and the n-grams that a chunk of documents holds often."""

    def __init__(self, size: int):
        self.size = size

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        sets = [ngram_hashes(text, self.size) for text in rows["text"]]
        grams, seen = np.unique(np.concatenate([*sets, np.zeros(0, dtype=np.uint64)]), return_counts=True)
        grams, seen = grams[seen >= FREQUENT_IN_CHUNK], seen[seen >= FREQUENT_IN_CHUNK]
        more, none = [None] * len(grams), [None] * len(sets)
        return {
            "id": rows["id"] + more,
            "n": [len(s) for s in sets] + more,
            "set_key": list(map(_set_key, sets)) + more,
            "gram": none + grams.tolist(),
            "seen": none + seen.tolist(),
        }


def _set_key(grams: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(grams.tobytes()) >> 1


class _SetBodies:
    def __init__(self, size: int):
        self.size = size

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        out: dict[str, list] = {"set_key": [], "n": [], "grams": []}
        for key, text in zip(rows["set_key"], rows["text"]):
            grams = ngram_hashes(text, self.size)
            if _set_key(grams) == key:  # another text can have the same id
                out["set_key"].append(key)
                out["n"].append(len(grams))
                out["grams"].append(grams.tobytes())
        return out


def _shared_ngrams(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, n_docs: int) -> DataFrame:
    """(gram, set_key) for the first n-grams that may be among those of another set too."""
    parts = max(16, n_docs // 8_000)
    table = docs.sparkSession.sparkContext.broadcast(frequent)
    packed = map_chunks(docs, _FirstNgrams(size, percent, table, parts), "part int, frequent boolean, grams binary, keys binary")
    return stored(packed.groupBy("part", "frequent").applyInArrow(_share, "gram long, set_key long"), "ngram-common")


class _FirstNgrams:
    """The first n-grams of every set in the global order, packed by the part that compares them."""

    def __init__(self, size: int, percent: int, frequent, parts: int):
        self.size, self.percent, self.frequent, self.parts = size, percent, frequent, parts

    def __call__(self, rows: dict[str, list]) -> dict[str, list]:
        known, grams, keys = self.frequent.value, [], []
        for text in rows["text"]:
            own = ngram_hashes(text, self.size)
            if not len(own):
                continue
            key = _set_key(own)
            if len(known):
                at = np.searchsorted(known, own)
                at[at == len(known)] = 0
                own = np.sort(np.where(known[at] == own, own | _LAST, own))
            needed = -(-self.percent * len(own) // 100)
            own = own[:len(own) - needed - (-len(own) // SHARED_SHARE)]
            grams.append(own)
            keys.append(np.full(len(own), key, dtype=np.int64))
        out: dict[str, list] = {"part": [], "frequent": [], "grams": [], "keys": []}
        if not grams:
            return out
        grams, keys = np.concatenate(grams), np.concatenate(keys)
        often = grams >= _LAST
        # A frequent n-gram is compared where its sets happen to be, not all in one part.
        part = np.where(often, keys % self.parts, (grams % np.uint64(self.parts)).astype(np.int64)) + self.parts * often
        order = np.argsort(part, kind="stable")
        part, grams, keys = part[order], grams[order] & ~_LAST, keys[order]
        starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        for a, b in zip(starts, [*starts[1:], len(part)]):
            out["part"].append(int(part[a] % self.parts))
            out["frequent"].append(bool(part[a] >= self.parts))
            out["grams"].append(grams[a:b].tobytes())
            out["keys"].append(keys[a:b].tobytes())
        return out


def _share(table: pa.Table) -> pa.Table:
    grams = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in table["grams"].to_pylist()])
    keys = np.concatenate([np.frombuffer(x, dtype=np.int64) for x in table["keys"].to_pylist()])
    order = np.lexsort((keys, grams))
    grams, keys = grams[order], keys[order]
    new = np.append(True, (grams[1:] != grams[:-1]) | (keys[1:] != keys[:-1]))
    grams, keys = grams[new], keys[new]
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts = np.diff(np.append(starts, len(grams)))
    kept = np.repeat(counts > 1, counts) | table["frequent"][0].as_py()
    return pa.table({"gram": grams[kept], "set_key": keys[kept]})


def _pieces(n: F.Column, sets: F.Column) -> F.Column:
    return F.greatest(F.ceil(sets / BLOCK_SETS), F.ceil(n / BLOCK_NGRAMS)).cast("int")


def _spread(meets: DataFrame, bodies: DataFrame) -> DataFrame:
    """Split each block at a fixed size; the set that names it is in every piece."""
    meets = meets.join(bodies.select("set_key", "n"), "set_key")
    sizes = meets.groupBy("block").agg(_pieces(F.sum("n"), F.count("*")).alias("pieces"))
    rows = meets.join(sizes, "block")
    pieces = rows.select("block", F.pmod(F.xxhash64("set_key"), "pieces").cast("string").alias("cell"), "set_key")
    named = sizes.select("block", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1).cast("array<string>")).alias("cell"),
                         F.col("block").alias("set_key"))
    return pieces.unionByName(named).distinct().withColumn("label", F.col("set_key"))


def _needed(percent: int) -> F.Column:
    """How many of its first n-grams a set shares with any set that it may be linked with."""
    return F.ceil(F.col("n") * percent / (100 * SHARED_SHARE))


def _remaining(shared: DataFrame, groups: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """Bring together the sets of different groups that still share enough of their first n-grams.

    Linked sets of different groups share `_needed` n-grams or more, so the commonest
    of a set's n-grams can be left out, one fewer than that.  In a split block, the
    pieces of its largest group meet only the pieces of the others, and those meet
    each other.
    """
    labels = stored(bodies.select("set_key", "n").join(groups.withColumnRenamed("id", "set_key"), "set_key", "left")
                    .select("set_key", "n", F.coalesce("component", "set_key").alias("label")), "set-labels")
    held = shared.select("gram", "set_key").join(lookup(labels), "set_key")
    rarest = Window.partitionBy("set_key").orderBy("sets", "gram")
    least = F.count("*").over(Window.partitionBy("set_key")) - _needed(percent) + 1
    held = (_in_several_groups(held).withColumns({"place": F.row_number().over(rarest), "kept": least})
            .where("place <= kept").select("gram", "set_key", "n", "label"))
    rows = stored(_in_several_groups(held).select("block", "set_key", "label", "n").distinct(), "mixed-groups")
    per_group = rows.groupBy("block", "label").agg(F.sum("n").alias("n"), F.count("*").alias("sets"))
    sizes = per_group.groupBy("block").agg(
        F.max_by("label", F.struct("sets", "label")).alias("main"),
        F.max_by("n", F.struct("sets", "label")).alias("main_n"), F.max("sets").alias("main_sets"),
        F.sum("n").alias("n"), F.sum("sets").alias("sets"),
    ).select("block", "main", _pieces(F.col("main_n"), F.col("main_sets")).alias("mains"),
             _pieces(F.col("n") - F.col("main_n"), F.col("sets") - F.col("main_sets")).alias("others"))
    place = F.xxhash64("set_key")
    own = F.pmod(place, F.when(F.col("label") == F.col("main"), F.col("mains")).otherwise(F.col("others"))).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    cells = F.when(
        F.col("label") == F.col("main"), F.transform(every("others"), lambda o: F.concat_ws("-", F.lit("m"), "own", o)),
    ).otherwise(F.concat(
        F.transform(every("mains"), lambda m: F.concat_ws("-", F.lit("m"), m, "own")),
        F.transform(F.filter(every("others"), lambda o: o != F.col("own")),
                    lambda o: F.concat_ws("-", F.lit("o"), F.least(o, "own"), F.greatest(o, "own")))))
    return (rows.drop("n").join(sizes, "block").withColumn("own", own)
            .select("block", F.explode(cells).alias("cell"), "set_key", "label"))


def _in_several_groups(held: DataFrame) -> DataFrame:
    """The rows whose n-gram occurs in different groups, with the smallest of them and the number of sets."""
    mixed = (held.groupBy("gram").agg(F.min("label").alias("block"), F.max("label").alias("other"), F.count("*").alias("sets"))
             .where("block <> other").drop("other"))
    return held.join(mixed, "gram")


def _linked(bodies: DataFrame, cells: DataFrame, percent: int) -> DataFrame:
    """Links (set_key, label) that join the similar sets of every cell."""
    ship_package(bodies.sparkSession)

    def link(table: pa.Table) -> pa.Table:
        keys = table["set_key"].to_numpy()
        before = table["label"].to_numpy()
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table["grams"].to_pylist()]
        after = linked_labels(sets, before, percent)
        new = after != before
        return pa.table({"set_key": np.concatenate([keys[new], before[new]]), "label": np.concatenate([after[new]] * 2)})

    rows = bodies.select("set_key", "grams").join(lookup(stored(cells, "ngram-cells")), "set_key")
    return stored(rows.groupBy("block", "cell").applyInArrow(link, "set_key long, label long").distinct(), "ngram-links")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity of 0.75 or more."""
    return near_duplicates(read_table(spark, root, "documents"))
