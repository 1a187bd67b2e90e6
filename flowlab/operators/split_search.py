"""The best split of nodes that are too large for one task.

Rows stay where they are, stored with the number of the range that each value lies in.
Every task counts the classes of its rows per node, feature and range.  The counts give the
exact score of each split between two ranges, and a bound on what any split inside a range
can reach.  Only ranges whose bound isn't below the best score found are searched value by
value, so that few values are shuffled and the result is still the best of all splits.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .tree import midpoint, running_scores

# Class counts that a task holds at once; with more nodes, there are fewer ranges or several passes.
CELLS = 1 << 23
FEWEST_RANGES = 64
# Rows from which the ends of the ranges are taken.  They decide how much is searched, not what is found.
SAMPLED_ROWS = 100_000

# The best split between two ranges has the numbers of both; a range to search has only its own.
FOUND = "node int, feat int, range int, next int, score double, before array<bigint>"
# From features (rows x features) and members: for each tree, the number of the node that each row has reached, or -1.
Placer = Callable[[np.ndarray, np.ndarray], Iterator[np.ndarray]]


def range_ends(rows: DataFrame, n_rows: int, m: int, ranges: int) -> list[np.ndarray]:
    """For each feature, ascending values that cut the rows into about `ranges` equal parts; frequent values get a range of their own."""
    part = min(1.0, SAMPLED_ROWS / max(1, n_rows))
    sample = rows.select(*[f"f{i}" for i in range(m)])
    values = np.sort((sample.sample(part, 0) if part < 1 else sample).toPandas().to_numpy(np.float64), axis=0)
    at = np.linspace(0, len(values) - 1, ranges + 1).astype(int)[1:-1] if len(values) else []
    ends = []
    for i in range(m):
        found, times = np.unique(values[at, i], return_counts=True)
        ends.append(np.union1d(found, np.nextafter(found[times > 1], -np.inf)))
    return ends


def store_ranged(rows: DataFrame, place: Placer, ends: list[np.ndarray]) -> DataFrame:
    """Store the rows that `place` puts anywhere, with the range of every value.

    `rows` have a class ``y``, ``members`` and features ``f0``, ``f1``, ..., or were stored
    before.  Each row becomes one binary value, since many columns take long to hand to Python.
    """
    record, stored = _record(len(ends)), rows.columns == ["row"]

    def pack(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            packed = _unpacked(batch, record) if stored else np.empty(batch.num_rows, dtype=record)
            if not stored:
                packed["y"], packed["members"] = batch["y"].to_numpy(), batch["members"].to_numpy()
                for i, e in enumerate(ends):
                    packed["x"][:, i] = x = batch[f"f{i}"].to_numpy()
                    packed["range"][:, i] = np.searchsorted(e, x)
            placed = np.zeros(len(packed), dtype=bool)
            for node in place(packed["x"], packed["members"]):
                placed |= node >= 0
            packed = packed[placed]
            offsets = np.arange(len(packed) + 1) * record.itemsize
            buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(packed.tobytes())]
            yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(packed), buffers)], ["row"])

    path = f"{work_dir(rows.sparkSession, 'trees')}/ranged"
    rows.mapInArrow(pack, "row binary").write.parquet(path)
    return rows.sparkSession.read.schema("row binary").parquet(path)


def _record(m: int) -> np.dtype:
    return np.dtype([("members", np.int64), ("x", np.float64, (m,)), ("range", np.int32, (m,)), ("y", np.int32)])


def _unpacked(batch: pa.RecordBatch, record: np.dtype) -> np.ndarray:
    """The rows of a batch as an array, without a copy."""
    column = batch["row"].cast(pa.binary())
    _, offsets, data = column.buffers()
    return np.frombuffer(data, record, len(column), np.frombuffer(offsets, np.int32)[column.offset])


def best_splits(rows: DataFrame, place: Placer, nodes: list[np.ndarray], m: int, ends: list[np.ndarray], exact: bool) -> dict[int, tuple]:
    """{number of the node: (feature, threshold, class counts on the left)} for the nodes with these class counts.

    The rows are those of :func:`store_ranged`, with the same `ends`.  With `exact`, any value may be a threshold, else only the `ends` of ranges.  A node
    without two distinct values of any feature is missing.
    """
    n_classes = len(nodes[0])
    step = max(1, CELLS // (FEWEST_RANGES * m * n_classes))
    out = {}
    for start in range(0, len(nodes), step):
        part = nodes[start:start + step]
        most = max(FEWEST_RANGES, CELLS // (len(part) * m * n_classes))
        # Ranges are joined, `joined` of them at a time, if there are too many.
        joined = [-(-len(e) // most) if exact and len(e) > most else 1 for e in ends]
        found = _search(rows, _Cells(place, start, len(part), n_classes, joined, [e[::j] for e, j in zip(ends, joined)]), np.array(part), exact)
        out |= {start + node: split for node, split in found.items()}
    return out


def _search(rows: DataFrame, cells: _Cells, totals: np.ndarray, exact: bool) -> dict[int, tuple]:
    spark, ends, m, width = rows.sparkSession, cells.ends, len(cells.ends), cells.width
    counted = rows.mapInArrow(lambda batches: cells.count(batches), "node int, cell bigint, n bigint")
    scorer = _RangeScorer(totals, ends, exact)
    path = f"{work_dir(spark, 'splits')}/ranges"
    counted.groupBy("node", "cell").agg(F.sum("n").alias("n")).groupBy("node").applyInPandas(lambda node: scorer(node), FOUND).write.parquet(path)
    scored = spark.read.schema(FOUND).parquet(path)
    between = scored.where("next is not null").collect()
    slot = ((F.col("node").cast("bigint") * m + F.col("feat")) * width + F.col("range")).alias("slot")
    inside = scored.where("next is null").select(slot, "before")
    wanted = inside.select("slot").toPandas()["slot"].to_numpy(np.int64)

    def slot_of(r, number: int) -> int:
        return (r["node"] * m + r["feat"]) * width + number

    # The values on both sides of a split between ranges decide its threshold.
    sides = [slot_of(r, number) for r in between for number in (r["range"], r["next"]) if exact and not _single(ends[r["feat"]], number)]
    picked = {}
    if len(wanted) or sides:
        wanted = np.union1d(wanted, sides).astype(np.int64)
        values = rows.mapInArrow(lambda batches: cells.pick(batches, wanted), "slot bigint, x double, y int")
        values = values.groupBy("slot", "x", "y").agg(F.count("*").alias("n"))
        found = values.groupBy("slot").cogroup(inside.groupBy("slot")).applyInPandas(
            lambda values, slot: _inside(values, slot, totals, m * width),
            "slot bigint, low double, high double, score double, thr double, counts array<bigint>").collect()
        picked = {r["slot"]: r for r in found}
    # Equal scores: the first feature, then the lowest threshold.
    best = {}
    for r in between:
        end, start = ends[r["feat"]][r["range"]], None
        if exact:
            end, start = (picked[at][side] if (at := slot_of(r, number)) in picked else ends[r["feat"]][number]
                          for side, number in (("high", r["range"]), ("low", r["next"])))
        best[r["node"]] = ((r["score"], -r["feat"], -r["range"] - 0.5), (r["feat"], float(midpoint(end, start) if exact else end), r["before"]))
    for at, r in picked.items():
        (node, feat), number = divmod(at // width, m), at % width
        order = (r["score"], -feat, -number)
        if r["score"] is not None and (node not in best or order > best[node][0]):
            best[node] = (order, (feat, r["thr"], r["counts"]))
    return {node: (feat, thr, np.array(left, dtype=np.int64)) for node, (_, (feat, thr, left)) in best.items()}


def _single(ends: np.ndarray, number: int) -> bool:
    """Whether only one value can lie in a range."""
    return 0 < number < len(ends) and np.nextafter(ends[number], -np.inf) <= ends[number - 1]


class _Cells:
    """What every task does with its rows for some nodes: count them by node, feature, range and class, and pick values."""

    def __init__(self, place: Placer, first: int, n_nodes: int, n_classes: int, joined: list[int], ends: list[np.ndarray]):
        self.place, self.first, self.n_nodes, self.n_classes, self.joined, self.ends = place, first, n_nodes, n_classes, joined, ends
        self.width = max(map(len, ends)) + 1

    def _placed(self, batches):
        """Batches of rows with their ranges and, for each tree, the rows in these nodes and the places of their nodes."""
        record = _record(len(self.ends))
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = _unpacked(batch, record)
            ranges = rows["range"].T.astype(np.int64, order="C")
            for i, joined in enumerate(self.joined):
                if joined > 1:
                    ranges[i] = (ranges[i] + joined - 1) // joined
            for node in self.place(rows["x"], rows["members"]):
                at = np.flatnonzero((node >= self.first) & (node < self.first + self.n_nodes))
                if len(at):
                    yield rows, ranges, at, node[at] - self.first

    def count(self, batches):
        counts = np.zeros((len(self.ends), self.n_nodes * self.width * self.n_classes), dtype=np.int64)
        for rows, ranges, at, node in self._placed(batches):
            base = node * (self.width * self.n_classes) + rows["y"][at]
            for own, number in zip(counts, ranges):
                np.add.at(own, base + number[at] * self.n_classes, 1)
        for i, own in enumerate(counts):
            cell = np.flatnonzero(own)
            node, within = np.divmod(cell, self.width * self.n_classes)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node.astype(np.int32)), pa.array(i * self.width * self.n_classes + within), pa.array(own[cell])], ["node", "cell", "n"])

    def pick(self, batches, wanted: np.ndarray):
        """The values in the `wanted` ranges, with the class of their row."""
        m = len(self.ends)
        held = np.zeros((self.n_nodes * m, self.width), dtype=bool)
        held.ravel()[wanted] = True
        features = np.flatnonzero(held.reshape(self.n_nodes, m, -1).any(axis=(0, 2)))
        for rows, ranges, at, node in self._placed(batches):
            for i in features:
                slot = (node * m + i) * self.width + ranges[i][at]
                own = np.flatnonzero(held.ravel()[slot])
                if len(own):
                    yield pa.RecordBatch.from_arrays([pa.array(slot[own]), pa.array(rows["x"][at[own], i]), pa.array(rows["y"][at[own]])], ["slot", "x", "y"])


class _RangeScorer:
    """The best split of a node between two ranges, and the ranges that may hold a better one."""

    def __init__(self, totals: np.ndarray, ends: list[np.ndarray], exact: bool):
        self.totals, self.ends, self.exact = totals, ends, exact

    def __call__(self, cells: pd.DataFrame) -> pd.DataFrame:
        node = int(cells["node"].iloc[0])
        total, m, width = self.totals[node], len(self.ends), max(map(len, self.ends)) + 1
        place, of = np.divmod(cells["cell"].to_numpy(), len(total))
        counts = np.zeros((m * width, len(total)), dtype=np.int64)
        counts[place, of] = cells["n"]
        found, bounds, top = [], [], -np.inf
        for f in range(m):
            used = np.flatnonzero(counts[f * width:(f + 1) * width].any(axis=1))
            own = counts[f * width + used]
            upto = own.cumsum(axis=0)
            score = _scores(upto, total)
            if len(used) > 1 and score[:-1].max() > top:
                j = int(np.argmax(score[:-1]))
                top = score[j]
                found = [(node, f, used[j], used[j + 1], top, upto[j])]
            if self.exact:
                before = upto - own
                bound = _bounds(before, upto, total, np.append(_scores(before[:1], total), score[:-1]), score)
                bounds += [(node, f, r, None, b, left) for r, b, left, n in zip(used, bound, before, own.sum(axis=1))
                           if n > 1 and not _single(self.ends[f], r)]
        # A bound may be rounded down a little.
        found += [r for r in bounds if r[4] * (1 + 1e-9) >= top]
        return pd.DataFrame(found, columns=["node", "feat", "range", "next", "score", "before"]).astype({"next": "Int32"})


def _scores(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Score of splits with these class counts on the left; a side without rows adds nothing."""
    out = np.zeros(len(left))
    for side in (left, total - left):
        out += (side * side).sum(axis=1).astype(np.float64) / np.maximum(side.sum(axis=1), 1)
    return out


def _bounds(before: np.ndarray, upto: np.ndarray, total: np.ndarray, score_before: np.ndarray, score_upto: np.ndarray) -> np.ndarray:
    """What no split inside the ranges can exceed, from the class counts left of each range and up to its end.

    A row that changes sides changes the score by at most 2.  And the score is
    ``sum(total^2)/n + n/(n_left n_right) |left - n_left total/n|^2``, where the last vector
    moves little within a range.
    """
    n, rows = total.sum(), upto - before
    moved = rows.sum(axis=1)
    steps = (score_before + score_upto) / 2 + moved
    share = total / n
    off = np.minimum(*[np.linalg.norm(left - left.sum(axis=1)[:, None] * share, axis=1) for left in (before, upto)])
    off += np.linalg.norm(np.maximum(rows, moved[:, None] * share), axis=1)
    sides = np.minimum(*[left.sum(axis=1).astype(np.float64) * (n - left.sum(axis=1)) for left in (before, upto)])
    with np.errstate(divide="ignore"):
        return np.minimum(steps, (total.astype(np.float64) ** 2).sum() / n + n / sides * off ** 2)


def _inside(values: pd.DataFrame, slot: pd.DataFrame, totals: np.ndarray, slots: int) -> pd.DataFrame:
    """The lowest and highest value of one range and, if it is to be searched, the best split between two of its values."""
    values = values.sort_values("x")
    x, y, n = (values[c].to_numpy() for c in ("x", "y", "n"))
    found = {"slot": [values["slot"].iloc[0]], "low": [x[0]], "high": [x[-1]], "score": [None], "thr": [None], "counts": [None]}
    between = np.flatnonzero(x[:-1] < x[1:])
    if len(slot) and len(between):
        before = np.array(slot["before"].iloc[0], dtype=np.int64)
        score = running_scores(y[:, None], totals[found["slot"][0] // slots], n[:, None], before)[between, 0]
        j = between[int(np.argmax(score))]
        left = before.copy()
        np.add.at(left, y[:j + 1], n[:j + 1])
        found |= {"score": [score.max()], "thr": [float(midpoint(x[j], x[j + 1]))], "counts": [left]}
    return pd.DataFrame(found).astype({"score": float, "thr": float})
