"""Exact radius neighbourhoods, k-nearest distances and DBSCAN on Spark.

The vectors are standardised features whose tail is one-hot categories, so
every post with the same categorical signature ("block") shares the tail
exactly. The squared distance between two posts is at least the squared
distance between their block tails, which gives an exact lower bound per
pair of blocks: block pairs whose bound exceeds the radius can never hold
neighbours and are skipped without looking at a single post.

Work is organised as follows:

1. Identical vectors collapse into one weighted point (a post repeated many
   times costs one row).
2. Points are grouped by block, and blocks of more than ``TILE`` points are
   cut into tiles by hashing, so no group grows with the data.
3. The block table (bounded by the product of category counts, not by the
   data) is paired with itself to find candidate block pairs. A point travels
   once per candidate tile, with its numeric features only: the rest of the
   distance is the same for all points of two blocks.
4. For each candidate tile pair, a NumPy kernel inside ``applyInPandas``
   splits both tiles into leaves of at most ``LEAF`` close points. The boxes
   around two leaves mostly tell that all of their points are neighbours, or
   none; only the others are compared point by point. A kernel emits only
   aggregates: neighbour counts or the k smallest distances. Many tile pairs
   share one pandas call, so the Python overhead stays per batch.

Clusters do not need every neighbour. Points of one block are gathered in
cells so small that all of a cell's points are neighbours. The boxes around the
points of two cells tell most of what matters: which cells surely hold only
core points, and which surely belong together. Points are compared only where
boxes leave it open, so that work follows the number of cells, not of pairs of
points. Clusters are the connected components of the linked cells, found with
alternating large-star / small-star rounds (Kiveris et al., 2014), each round
checkpointed to the shared checkpoint folder.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import stored

EPS = 4.5
MIN_SAMPLES = 28
K_NEIGHBOURS = 5
TILE = 32_768
LEAF = 128
ROWS_PER_BATCH = 131_072
LEAST_ROWS = 2048
# Squared distances closer than this to a limit are not decided by boxes.
SLACK = 1e-9
# The block table is broadcast for pairing; it is bounded by the product of
# the category counts. Larger tables mean the tail is not categorical.
MAX_BLOCKS = 100_000
# Above every cluster number and post id.
NONE = np.iinfo(np.int64).max


# ---------------------------------------------------------------------------
# Points, blocks and tile pairs


def unique_points(vectors: DataFrame, numeric_dims: int) -> tuple[DataFrame, DataFrame]:
    """Collapse identical vectors: stored (uid, w, vec, num, cat) and the membership (id, uid).

    ``uid`` is the smallest post id holding the vector and ``w`` the number of posts holding it. The aggregation combines
    map-side. The membership join goes by a hash, as sorting whole vectors takes most of the time of a clustering; adaptive
    execution can split it when one vector is very frequent.
    """
    points = vectors.groupBy("features").agg(F.min("id").alias("uid"), F.count(F.lit(1)).alias("w"))
    points = stored(points.select(
        "uid", "w", F.col("features").alias("vec"),
        F.slice("features", 1, numeric_dims).alias("num"),
        F.slice("features", numeric_dims + 1, F.size("features")).alias("cat"),
    ))
    named = points.select(F.xxhash64("vec").alias("hash"), "vec", "uid")
    # Written as two bounds, equality of the vectors stays out of the sort keys.
    same = (F.col("features") >= F.col("vec")) & (F.col("features") <= F.col("vec"))
    membership = vectors.withColumn("hash", F.xxhash64("features")).join(named, "hash").where(same).select("id", "uid")
    return points, membership


def block_table(points: DataFrame, numeric_dims: int) -> DataFrame:
    """One row per categorical signature: id, tail, weight, size, tiles and numeric box."""
    blocks = points.groupBy("cat").agg(
        F.sum("w").alias("bw"),
        F.count(F.lit(1)).alias("nu"),
        *[F.min(F.col("num")[i]).alias(f"lo{i}") for i in range(numeric_dims)],
        *[F.max(F.col("num")[i]).alias(f"hi{i}") for i in range(numeric_dims)],
    )
    blocks = blocks.select(
        F.xxhash64("cat").alias("block"), "cat", "bw", "nu",
        F.ceil(F.col("nu") / F.lit(TILE)).cast("int").alias("tiles"),
        F.array(*[F.col(f"lo{i}") for i in range(numeric_dims)]).alias("lo"),
        F.array(*[F.col(f"hi{i}") for i in range(numeric_dims)]).alias("hi"),
    )
    n_blocks = blocks.count()
    if n_blocks > MAX_BLOCKS:
        raise ValueError(f"{n_blocks} categorical blocks exceed the supported {MAX_BLOCKS}")
    return blocks


def tiled_points(points: DataFrame, blocks: DataFrame) -> DataFrame:
    """Points with their block and a hashed tile within the block."""
    b = F.broadcast(blocks.select("cat", "block", "tiles"))
    return points.join(b, "cat").select(
        "uid", "w", "vec", "num", "block", F.pmod(F.xxhash64("uid"), F.col("tiles")).cast("int").alias("tile"),
    )


def _block_arrays(blocks: DataFrame) -> dict[str, np.ndarray]:
    """The block table as NumPy arrays sorted by block id (bounded by ``MAX_BLOCKS`` rows)."""
    rows = blocks.select("block", "cat", "tiles", "bw", "nu", "lo", "hi").orderBy("block").collect()
    if not rows:
        return {"block": np.zeros(0, dtype=np.int64)}
    return {
        "block": np.array([r.block for r in rows], dtype=np.int64),
        "cat": np.array([r.cat for r in rows], dtype=np.float64).reshape(len(rows), -1),
        "tiles": np.array([r.tiles for r in rows], dtype=np.int32),
        "bw": np.array([r.bw for r in rows], dtype=np.int64),
        "nu": np.array([r.nu for r in rows], dtype=np.int64),
        "lo": np.array([r.lo for r in rows], dtype=np.float64).reshape(len(rows), -1),
        "hi": np.array([r.hi for r in rows], dtype=np.float64).reshape(len(rows), -1),
    }


BLOCK_PAIRS_DDL = "a bigint, ta int, b bigint, tb int, t double, size bigint"


def _tail_distances(a: dict, part: np.ndarray) -> np.ndarray:
    """Squared distances between the tails of some blocks and of all blocks."""
    diff = a["cat"][part][:, None, :] - a["cat"][None, :, :]
    return np.einsum("ijk,ijk->ij", diff, diff)


def block_pairs(blocks: DataFrame, eps: float) -> DataFrame:
    """Block pairs whose tails lie within ``eps``: (a, ta, b, tb, t, size), computed without a join between block rows.

    The block table is bounded by the product of the category counts, so it
    is broadcast as arrays; each task takes a slice of left blocks and tests
    them against every block with NumPy. ``t`` is the squared distance of the
    tails and ``size`` the number of points of an average tile pair. The pairs are unordered (a <= b).
    """
    spark = blocks.sparkSession
    arrays = _block_arrays(blocks)
    if len(arrays["block"]) == 0:
        return spark.createDataFrame([], BLOCK_PAIRS_DDL)
    shared = spark.sparkContext.broadcast(arrays)
    eps2 = eps * eps
    # Left blocks per NumPy step, so one step holds a few million tail entries.
    step = max(1, 4_000_000 // max(1, arrays["cat"].size))

    def compute(frames):
        a = shared.value
        size = a["nu"] // a["tiles"] + 1
        for frame in frames:
            left = np.searchsorted(a["block"], frame["block"].to_numpy())
            for start in range(0, len(left), step):
                part = left[start:start + step]
                tails = _tail_distances(a, part)
                keep = (tails <= eps2) & (a["block"][None, :] >= a["block"][part][:, None])
                rows, cols = np.nonzero(keep)
                yield pd.DataFrame({
                    "a": a["block"][part[rows]], "ta": a["tiles"][part[rows]],
                    "b": a["block"][cols], "tb": a["tiles"][cols],
                    "t": tails[rows, cols], "size": size[part[rows]] + size[cols],
                })

    return blocks.select("block").repartition(spark.sparkContext.defaultParallelism).mapInPandas(compute, BLOCK_PAIRS_DDL)


def tile_pairs(pairs: DataFrame) -> DataFrame:
    """Expand block pairs to tile pairs (a, i, b, j, t, size) with a pair id.

    Within one block only i <= j is kept, and a tile paired with itself is
    marked ``same``.
    """
    tp = pairs.withColumn("i", F.explode(F.sequence(F.lit(0), F.col("ta") - 1)))
    tp = tp.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("tb") - 1)))
    tp = tp.where((F.col("a") != F.col("b")) | (F.col("i") <= F.col("j")))
    same = (F.col("a") == F.col("b")) & (F.col("i") == F.col("j"))
    return tp.select("a", "i", "b", "j", "t", "size", F.xxhash64("a", "i", "b", "j").alias("pair"), same.alias("same"))


def _width(points: DataFrame) -> int:
    """Number of numeric features; 0 without any point."""
    first = points.select(F.size("num")).first()
    return first[0] if first else 0


def _batched(rows: DataFrame, n_rows: int) -> DataFrame:
    """Deal the rows of tile pairs over batches of about ``ROWS_PER_BATCH`` rows, and those over partitions.

    A partition holds a few batches, so the Python work is parallel unless
    there are few rows, and a sort of one partition stays in memory.
    """
    least = min(rows.sparkSession.sparkContext.defaultParallelism * 4, math.ceil((n_rows + 1) / LEAST_ROWS))
    batches = max(least, math.ceil(n_rows / ROWS_PER_BATCH))
    rows = rows.withColumn("batch", F.pmod(F.col("pair"), F.lit(batches)))
    return rows.repartition(max(least, batches // 8), "batch")


def pair_rows(left_points: DataFrame, right_points: DataFrame, tps: DataFrame) -> DataFrame:
    """Rows (batch, pair, side, t, point columns, v0..vN) for every tile pair; side 0 is the left tile.

    A tile paired with itself appears once, as side 0. Numeric features travel
    as plain double columns so Arrow hands them to NumPy without per-row
    objects.
    """
    width = _width(left_points)

    def expand(points: DataFrame, side: int, cond) -> DataFrame:
        keep = [points[c] for c in points.columns if c not in ("num", "block", "tile")]
        return points.join(tps, cond(points)).select(
            "pair", F.lit(side).alias("side"), "t", *keep, *[points["num"][i].alias(f"v{i}") for i in range(width)]
        )

    left = expand(left_points, 0, lambda p: (p["block"] == tps["a"]) & (p["tile"] == tps["i"]))
    right = expand(
        right_points, 1, lambda p: (p["block"] == tps["b"]) & (p["tile"] == tps["j"]) & ~tps["same"]
    )
    return _batched(left.unionByName(right), tps.agg(F.sum("size")).first()[0] or 0)


# ---------------------------------------------------------------------------
# NumPy kernels (run inside applyInPandas, one call per batch of tile pairs)


class _Leaves:
    """Points of a tile in leaves of at most ``LEAF`` close ones: their rows in leaf order, and a box around each leaf."""

    def __init__(self, x: np.ndarray, rows: np.ndarray):
        parts, todo = [], [rows] if len(rows) else []
        while todo:
            part = todo.pop()
            if len(part) <= LEAF:
                parts.append(part)
                continue
            values = x[part]
            widest = values[:, np.ptp(values, axis=0).argmax()] if x.shape[1] else np.zeros(len(part))
            order, half = np.argpartition(widest, len(part) // 2), len(part) // 2
            todo += [part[order[:half]], part[order[half:]]]
        self.rows = np.concatenate(parts) if parts else np.zeros(0, np.int64)
        self.x = x[self.rows]
        self.ends = np.cumsum([len(part) for part in parts], dtype=np.int64)
        self.starts = self.ends - [len(part) for part in parts] if parts else self.ends
        self.low = np.minimum.reduceat(self.x, self.starts) if parts else self.x
        self.high = np.maximum.reduceat(self.x, self.starts) if parts else self.x

    def __len__(self) -> int:
        return len(self.starts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum of the values, given by row of the batch, in each leaf."""
        return np.add.reduceat(values[self.rows], self.starts) if len(self) else np.zeros(0)

    def places(self, leaves: np.ndarray) -> np.ndarray:
        """Places, in leaf order, of the points of some leaves."""
        return np.concatenate([np.arange(self.starts[i], self.ends[i]) for i in leaves])


def _gaps(a: _Leaves, b: _Leaves) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance that points of two leaves can have, for every pair of leaves."""
    near, far = np.zeros((len(a), len(b))), np.zeros((len(a), len(b)))
    for d in range(a.x.shape[1]):
        over, under = a.low[:, d, None] - b.high[None, :, d], b.low[None, :, d] - a.high[:, d, None]
        near += np.maximum(np.maximum(over, under), 0.0) ** 2
        far += np.minimum(over, under) ** 2
    return near, far


def _sq_distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Exact squared distances by differences, one feature at a time."""
    out = np.zeros((len(x), len(y)))
    for d in range(x.shape[1]):
        diff = x[:, d, None] - y[None, :, d]
        diff *= diff
        out += diff
    return out


def _within(x: np.ndarray, y: np.ndarray, room: float | np.ndarray) -> np.ndarray:
    """1.0 where a row of ``y`` lies within the squared distance ``room`` of a row of ``x``, else 0.0.

    ``room`` is one number, or a column with one for each row of ``x``.

    One matrix product gives all distances up to rounding; those too close to the limit are computed by differences.
    """
    middle = x.mean(axis=0)
    cx, cy = x - middle, y - middle
    xx, yy = np.einsum("ij,ij->i", cx, cx), np.einsum("ij,ij->i", cy, cy)
    d2 = np.c_[cx, xx, np.ones(len(x))] @ np.c_[-2.0 * cy, np.ones(len(y)), yy].T
    slack = 1e-13 * (1.0 + abs(room) + xx.max() + yy.max())
    unsure = (d2 <= room + slack) & (d2 > room - slack)
    found = np.less_equal(d2, room, out=d2)
    if unsure.any():
        rows, cols = np.nonzero(unsure)
        diff = x[rows] - y[cols]
        found[rows, cols] = np.einsum("ij,ij->i", diff, diff) <= np.broadcast_to(room, found.shape)[rows, cols]
    return found


class _Batch:
    """A batch of tile pairs as NumPy arrays, with the row ranges of each pair's two sides."""

    def __init__(self, frame: pd.DataFrame):
        frame = frame.sort_values(["pair", "side"], kind="stable")
        self.frame = frame
        vcols = [c for c in frame.columns if c.startswith("v") and c[1:].isdigit()]
        vcols.sort(key=lambda c: int(c[1:]))
        self.x = frame[vcols].to_numpy(dtype=np.float64)
        pair = frame["pair"].to_numpy()
        self.side = frame["side"].to_numpy()
        self.t = frame["t"].to_numpy()
        self.starts = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]]) if len(pair) else np.zeros(0, int)
        self.ends = np.r_[self.starts[1:], len(pair)].astype(int)

    def column(self, name: str) -> np.ndarray:
        return self.frame[name].to_numpy()

    def pairs(self):
        """(left rows, right rows, tail distance) per tile pair; right is None for a tile paired with itself."""
        for s, e in zip(self.starts.tolist(), self.ends.tolist()):
            m = s + int(np.searchsorted(self.side[s:e], 1))
            yield np.arange(s, m), None if m == e else np.arange(m, e), self.t[s]


def neighbour_count_kernel(eps: float):
    """Per point, the weighted number of points of the partner tile within eps."""
    eps2 = eps * eps

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        batch = _Batch(frame)
        w = batch.column("w").astype(np.float64)
        counts = np.zeros(len(w))
        for left, right, t in batch.pairs():
            a = _Leaves(batch.x, left)
            b = a if right is None else _Leaves(batch.x, right)
            near, far = _gaps(a, b)
            full = far + t <= eps2 - SLACK
            part = (near + t <= eps2 + SLACK) & ~full
            counts[a.rows] += np.repeat(full @ b.sums(w), a.ends - a.starts)
            if b is not a:
                counts[b.rows] += np.repeat(a.sums(w) @ full, b.ends - b.starts)
            for i in np.flatnonzero(part.any(axis=1)):
                # Within one tile, two leaves meet once, and a leaf counts its own points once.
                others = np.flatnonzero(part[i, i:]) + i if b is a else np.flatnonzero(part[i])
                if not len(others):
                    continue
                rows, places = a.rows[a.starts[i]: a.ends[i]], b.places(others)
                found = _within(a.x[a.starts[i]: a.ends[i]], b.x[places], eps2 - t)
                counts[rows] += found @ w[b.rows[places]]
                own = a.ends[i] - a.starts[i] if b is a and others[0] == i else 0
                counts[b.rows[places[own:]]] += w[rows] @ found[:, own:]
        return pd.DataFrame({"uid": batch.column("uid"), "n": counts.astype("int64")}).groupby(
            "uid", as_index=False, sort=False).sum()

    return kernel


def _k_smallest(d2: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Per row, the k smallest squared distances with every column repeated by its weight; infinity where there are fewer."""
    if (weights > 1).any():
        d2 = np.repeat(d2, np.minimum(weights, k).astype(int), axis=1)
    if d2.shape[1] < k:
        d2 = np.pad(d2, ((0, 0), (0, k - d2.shape[1])), constant_values=np.inf)
    return np.sort(np.partition(d2, k - 1, axis=1)[:, :k], axis=1)


def _nearest(queries: _Leaves, data: _Leaves, w: np.ndarray, k: int, tails: np.ndarray, limits: np.ndarray) -> np.ndarray:
    """Per query in leaf order, the k smallest squared distances to the data, as far as they lie within its limit.

    ``tails`` and ``limits`` are given by row of the batch, as are the weights ``w``. The leaves most surely near are
    searched first; what they hold bounds how far the others can matter.
    """
    out = np.full((len(queries.rows), k), np.inf)
    near, far = _gaps(queries, data)
    sizes = data.sums(w)
    for i in range(len(queries)):
        own = slice(queries.starts[i], queries.ends[i])
        t, limit = tails[queries.rows[own]], limits[queries.rows[own]]
        order = np.argsort(far[i], kind="stable")
        first = order[: np.searchsorted(np.cumsum(sizes[order]), k) + 1]
        places = data.places(first)
        found = _k_smallest(_sq_distances(queries.x[own], data.x[places]), w[data.rows[places]], k)
        reach = np.minimum(found[:, -1], limit - t).max() + SLACK
        rest = np.setdiff1d(np.flatnonzero(near[i] <= reach), first)
        if len(rest):
            places = data.places(rest)
            more = _k_smallest(_sq_distances(queries.x[own], data.x[places]), w[data.rows[places]], k)
            found = np.sort(np.c_[found, more], axis=1)[:, :k]
        out[own] = found + t[:, None]
    return out


def k_smallest_kernel(k: int, symmetric: bool):
    """Per point, its k smallest distances to the partner tile; queries may bring a tail distance and a limit each."""

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        batch = _Batch(frame)
        uid, w = batch.column("uid"), batch.column("w")
        limits = batch.column("r2") if "r2" in frame else np.full(len(uid), np.inf)
        uids, dists = [np.zeros(0, np.int64)], [np.zeros((0, k))]
        for left, right, _ in batch.pairs():
            a = _Leaves(batch.x, left)
            b = a if right is None else _Leaves(batch.x, right)
            for queries, data in ((a, b), (b, a)) if symmetric and b is not a else ((a, b),):
                if len(data) and len(queries) and (symmetric or right is not None):
                    uids.append(uid[queries.rows])
                    dists.append(_nearest(queries, data, w, k, batch.t, limits))
        found = np.sqrt(np.concatenate(dists))
        return pd.DataFrame({"uid": np.concatenate(uids), "d": pd.Series([d[np.isfinite(d)] for d in found], dtype=object)})

    return kernel


def _stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links as stars: every linked point with the smallest point of its component, which itself is left out."""
    ids, codes = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = codes[: len(src)], codes[len(src):]
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        ra, rb = root[a], root[b]
        low = np.minimum(ra, rb)
        np.minimum.at(root, ra, low)
        np.minimum.at(root, rb, low)
        while (root[root] != root).any():
            root = root[root]
    moved = root != np.arange(len(ids))
    return ids[moved], ids[root[moved]]


def _spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Few (row, column) entries of a 0/1 matrix that connect all rows and columns which its ones connect."""
    rows, cols = [], []
    row_open, col_open = near.any(axis=1), np.ones(near.shape[1], bool)
    while row_open.any():
        front = np.array([row_open.argmax()])
        row_open[front] = False
        while len(front):
            new = np.flatnonzero(near[front].any(axis=0) & col_open)
            col_open[new] = False
            rows.append(front[near[np.ix_(front, new)].argmax(axis=0)])
            cols.append(new)
            front = np.flatnonzero(near[:, new].any(axis=1) & row_open)
            row_open[front] = False
            rows.append(front)
            cols.append(new[near[np.ix_(front, new)].argmax(axis=1)] if len(front) else front)
    return (np.concatenate(rows), np.concatenate(cols)) if rows else (np.zeros(0, int), np.zeros(0, int))


class _Boxes(_Batch):
    """A batch of tile pairs whose rows are boxes: least values first, then greatest ones."""

    def pieces(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, float]]:
        """(rows, other rows, least and greatest squared distance between their points, tail distance).

        Every ordered pair of boxes comes once; a piece holds few enough of them to stay small.
        """
        low, high = np.split(self.x, 2, axis=1)
        for left, right, t in self.pairs():
            for rows, others in ((left, left),) if right is None else ((left, right), (right, left)):
                step = max(1, 1_000_000 // max(1, len(others)))
                for part in (rows[k: k + step] for k in range(0, len(rows), step)):
                    near, far = np.full((len(part), len(others)), t), np.full((len(part), len(others)), t)
                    for d in range(low.shape[1]):
                        over = low[part, d, None] - high[None, others, d]
                        under = low[None, others, d] - high[part, d, None]
                        near += np.maximum(np.maximum(over, under), 0.0) ** 2
                        far += np.minimum(over, under) ** 2
                    yield part, others, near, far, t


def sure_neighbours_kernel(eps: float):
    """Per cell, the weight of all cells that lie within eps of it as a whole."""

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        boxes = _Boxes(frame)
        w, n = boxes.column("w").astype(np.float64), np.zeros(len(frame))
        for rows, others, _, far, _ in boxes.pieces():
            n[rows] += (far <= eps * eps - SLACK) @ w[others]
        return pd.DataFrame({"uid": boxes.column("uid"), "n": n.astype("int64")})

    return kernel


def sure_links_kernel(eps: float):
    """Links (src, dst) that connect all cells of the batch which lie within eps of each other as a whole."""

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        boxes = _Boxes(frame)
        uid, links = boxes.column("uid"), [(np.zeros(0, np.int64),) * 2]
        for rows, others, _, far, _ in boxes.pieces():
            a, b = _spanning_links(far <= eps * eps - SLACK)
            links.append((uid[rows[a]], uid[others[b]]))
        src, dst = _stars(*(np.concatenate(side) for side in zip(*links)))
        return pd.DataFrame({"src": src, "dst": dst})

    return kernel


def sure_lowest_kernel(eps: float):
    """Per cell, the lowest value ``has`` of the cells that lie within eps of it as a whole."""

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        boxes = _Boxes(frame)
        has, lowest = boxes.column("has"), np.full(len(frame), NONE)
        for rows, others, _, far, _ in boxes.pieces():
            if len(others):
                found = np.where(far <= eps * eps - SLACK, has[others], NONE).min(axis=1)
                lowest[rows] = np.minimum(lowest[rows], found)
        return pd.DataFrame({"uid": boxes.column("uid"), "sure": lowest})[lowest < NONE]

    return kernel


def open_pairs_kernel(eps: float):
    """Pairs (a, b, t) of cells that may hold neighbours, where ``has`` of b is below ``wants`` of a."""

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        boxes = _Boxes(frame)
        uid, wants, has = (boxes.column(name) for name in ("uid", "wants", "has"))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for rows, others, near, _, t in boxes.pieces():
            a, b = np.nonzero((near <= eps * eps + SLACK) & (has[None, others] < wants[rows, None]))
            found.append((uid[rows[a]], uid[others[b]], np.full(len(a), t)))
        return pd.DataFrame(dict(zip("abt", (np.concatenate(side) for side in zip(*found)))))

    return kernel


def reached_kernel(eps: float):
    """Per query row, the weight ``n`` and the lowest value ``lowest`` of the data points within eps, where there are any."""
    eps2 = eps * eps

    def kernel(frame: pd.DataFrame) -> pd.DataFrame:
        batch = _Batch(frame)
        uid, w = batch.column("uid"), batch.column("w")
        n, lowest = np.zeros(len(uid)), np.full(len(uid), NONE)
        for left, right, _ in batch.pairs():
            if right is None or not len(left):
                continue
            queries, data = _Leaves(batch.x, left), _Leaves(batch.x, right)
            room = eps2 - batch.t[queries.rows]
            reached = _gaps(queries, data)[0] <= np.maximum.reduceat(room, queries.starts)[:, None] + SLACK
            for i, j in zip(*np.nonzero(reached)):
                own, there = slice(queries.starts[i], queries.ends[i]), slice(data.starts[j], data.ends[j])
                rows, values = queries.rows[own], w[data.rows[there]]
                within = _within(queries.x[own], data.x[there], room[own, None])
                n[rows] += within @ values.astype(np.float64)
                lowest[rows] = np.minimum(lowest[rows], np.where(within > 0, values, NONE).min(axis=1))
        hit = lowest < NONE
        return pd.DataFrame({"uid": uid[hit], "n": n[hit].astype("int64"), "lowest": lowest[hit]})

    return kernel


# ---------------------------------------------------------------------------
# Queries


def _points_and_blocks(vectors: DataFrame, numeric_dims: int):
    points, membership = unique_points(vectors, numeric_dims)
    blocks = stored(block_table(points, numeric_dims))
    return points, membership, blocks, tiled_points(points, blocks)


def _radius_tile_pairs(blocks: DataFrame, eps: float) -> DataFrame:
    """Tile pairs of the block pairs within ``eps``, stored once (they feed two joins per pass)."""
    return stored(tile_pairs(block_pairs(blocks, eps)))


def weighted_neighbour_counts(tiled: DataFrame, blocks: DataFrame, eps: float,
                              tps: DataFrame | None = None) -> DataFrame:
    """(uid, n): weighted number of points within eps of each unique point, itself included."""
    tps = _radius_tile_pairs(blocks, eps) if tps is None else tps
    rows = pair_rows(tiled.drop("vec"), tiled.drop("vec"), tps)
    partial = rows.groupBy("batch").applyInPandas(neighbour_count_kernel(eps), "uid bigint, n bigint")
    return partial.groupBy("uid").agg(F.sum("n").alias("n"))


def neighbour_counts(vectors: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES,
                     numeric_dims: int = 6) -> DataFrame:
    """Per post: neighbours within eps (itself included) and whether it is a core post."""
    points, membership, blocks, tiled = _points_and_blocks(vectors, numeric_dims)
    counts = weighted_neighbour_counts(tiled, blocks, eps)
    return membership.join(counts, "uid").select(
        "id", F.col("n").alias("neighbours"), (F.col("n") >= F.lit(min_samples)).alias("is_core")
    )


def _merge_k(partial: DataFrame, k: int) -> DataFrame:
    merged = partial.groupBy("uid").agg(F.array_sort(F.flatten(F.collect_list("d"))).alias("d"))
    return merged.select("uid", F.slice("d", 1, k).alias("d"))


def _far_queries(points: DataFrame, blocks: DataFrame, k: int) -> DataFrame:
    """Every block that can hold one of a point's k nearest posts: (uid, w, num, r2, b, tb, t), one row per point and block.

    ``r2`` is the square of a distance that holds k posts: ``dk`` of ``points`` where it is known, else the smallest at
    which the boxes of the blocks cover k posts.
    """
    arrays = _block_arrays(blocks)
    shared = blocks.sparkSession.sparkContext.broadcast(arrays)
    step = max(1, 2_000_000 // max(1, len(arrays["block"])))

    def compute(frames):
        a = shared.value
        for frame in frames:
            for block, part in frame.groupby("block"):
                tails = _tail_distances(a, np.searchsorted(a["block"], [block]))[0]
                for start in range(0, len(part), step):
                    asked = part.iloc[start:start + step]
                    x = np.array(asked["num"].tolist(), dtype=np.float64).reshape(len(asked), -1)
                    near, far = np.tile(tails, (len(x), 1)), np.tile(tails, (len(x), 1))
                    for d in range(x.shape[1]):
                        over, under = x[:, d, None] - a["hi"][None, :, d], a["lo"][None, :, d] - x[:, d, None]
                        near += np.maximum(np.maximum(over, under), 0.0) ** 2
                        far += np.minimum(over, under) ** 2
                    order = np.argsort(far, axis=1, kind="stable")
                    covered = np.cumsum(a["bw"][order], axis=1) >= k
                    bound = np.take_along_axis(far, order, axis=1)[np.arange(len(x)), covered.argmax(axis=1)]
                    bound = np.where(covered[:, -1], bound, np.inf)
                    r2 = np.fmin(asked["dk"].to_numpy(dtype=np.float64) ** 2, bound) + SLACK
                    rows, cols = np.nonzero(near <= r2[:, None])
                    yield pd.DataFrame({
                        "uid": asked["uid"].to_numpy()[rows], "w": asked["w"].to_numpy()[rows],
                        "num": asked["num"].to_numpy()[rows], "r2": r2[rows],
                        "b": a["block"][cols], "tb": a["tiles"][cols], "t": tails[cols],
                    })

    return points.select("uid", "w", "num", "block", "dk").mapInPandas(
        compute, "uid bigint, w bigint, num array<double>, r2 double, b bigint, tb int, t double")


def query_rows(queries: DataFrame, points: DataFrame) -> DataFrame:
    """Rows for a directed search: each query point against every tile of the block ``b`` it asks.

    Grouped by data tile (and by chunks of about ``TILE`` queries), so every
    data point travels once per query chunk and only the few query points
    are copied to each partner tile. Same row layout as :func:`pair_rows`.
    """
    width = _width(points)
    asked = stored(queries.withColumn("j", F.explode(F.sequence(F.lit(0), F.col("tb") - 1))).drop("tb"))
    chunks = stored(
        asked.groupBy("b", "j").agg(F.ceil(F.count(F.lit(1)) / F.lit(TILE)).cast("int").alias("chunks"))
    )

    def expand(rows: DataFrame, side: int) -> DataFrame:
        return rows.select(F.xxhash64("b", "j", "q").alias("pair"), F.lit(side).alias("side"), "t", "r2", "uid", "w",
                           *[F.col("num")[i].alias(f"v{i}") for i in range(width)])

    left = asked.join(chunks, ["b", "j"]).withColumn("q", F.pmod(F.xxhash64("uid"), F.col("chunks")).cast("int"))
    data = points.join(
        chunks.withColumn("q", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))),
        (points["block"] == F.col("b")) & (points["tile"] == F.col("j")),
    ).withColumns({"t": F.lit(0.0), "r2": F.lit(0.0)})
    return _batched(expand(left, 0).unionByName(expand(data, 1)), asked.count() + points.count())


def k_distance(vectors: DataFrame, k: int = K_NEIGHBOURS, eps: float = EPS, numeric_dims: int = 6) -> DataFrame:
    """Per post, the distance to its k-th nearest post, itself counted (null under k posts).

    Round one searches each point's own block and is exact where the k-th
    distance found there is no longer than the way to the nearest other block.
    The few remaining points then search every block that can hold one of
    their k nearest posts. The result does not depend on ``eps``.
    """
    points, membership, blocks, tiled = _points_and_blocks(vectors, numeric_dims)
    size = (2 * F.col("nu") / F.col("tiles")).cast("bigint")
    own = blocks.select(F.col("block").alias("a"), F.col("tiles").alias("ta"), F.col("block").alias("b"),
                        F.col("tiles").alias("tb"), F.lit(0.0).alias("t"), size.alias("size"))
    rows = pair_rows(tiled.drop("vec"), tiled.drop("vec"), stored(tile_pairs(own)))
    first = rows.groupBy("batch").applyInPandas(k_smallest_kernel(k, symmetric=True), "uid bigint, d array<double>")
    first = stored(_merge_k(first, k).select("uid", F.when(F.size("d") >= k, F.element_at("d", k)).alias("dk")))

    placed = tiled.drop("vec").join(first, "uid").join(F.broadcast(nearest_tails(blocks)), "block")
    is_near = F.coalesce(F.col("dk") * F.col("dk") <= F.col("gap"), F.lit(False))
    second = query_rows(_far_queries(placed.where(~is_near), blocks, k), tiled).groupBy("batch").applyInPandas(
        k_smallest_kernel(k, symmetric=False), "uid bigint, d array<double>"
    )
    second = _merge_k(second, k).select("uid", F.when(F.size("d") >= k, F.element_at("d", k)).alias("dk"))
    final = placed.where(is_near).select("uid", "dk").unionByName(second)
    return membership.join(final, "uid", "left").select("id", F.col("dk").alias("k_distance"))


def nearest_tails(blocks: DataFrame) -> DataFrame:
    """(block, gap): squared distance from each block's tail to the nearest other one, infinite for a single block."""
    arrays = _block_arrays(blocks)
    shared = blocks.sparkSession.sparkContext.broadcast(arrays)
    step = max(1, 4_000_000 // max(1, arrays["cat"].size if "cat" in arrays else 1))

    def compute(frames):
        a = shared.value
        for frame in frames:
            left = np.searchsorted(a["block"], frame["block"].to_numpy())
            for start in range(0, len(left), step):
                part = left[start:start + step]
                tails = _tail_distances(a, part)
                tails[np.arange(len(part)), part] = np.inf
                yield pd.DataFrame({"block": a["block"][part], "gap": tails.min(axis=1)})

    parallelism = blocks.sparkSession.sparkContext.defaultParallelism
    return blocks.select("block").repartition(parallelism).mapInPandas(compute, "block bigint, gap double")


def _star_round(edges: DataFrame, large: bool) -> DataFrame:
    """One large-star or small-star round over undirected edges stored as (src, dst), src != dst."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    if large:
        low = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
        out = (
            both.where(F.col("dst") > F.col("src"))
            .join(low, "src")
            .select(F.col("dst").alias("src"), F.col("m").alias("dst"))
        )
    else:
        smaller = both.where(F.col("dst") < F.col("src"))
        low = smaller.groupBy("src").agg(F.min("dst").alias("m"))
        out = smaller.join(low, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst")).unionByName(
            low.select("src", F.col("m").alias("dst"))
        )
    return out.where(F.col("src") != F.col("dst")).distinct()


def _signature(edges: DataFrame) -> tuple:
    """Edge count and hash sum of an edge set: one cheap aggregate over stored edges."""
    row = edges.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)")).alias("h")
    ).first()
    return row["n"], row["h"]


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """(node, label): label is the smallest node of the node's component.

    Alternates large-star and small-star rounds until a round changes
    nothing; every round is checkpointed so lineage stays short.
    """
    current = stored(edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct())
    signature = _signature(current)
    for _ in range(max_rounds):
        nxt = stored(_star_round(_star_round(current, large=True), large=False))
        nxt_signature = _signature(nxt)
        # Different signatures prove a change; equal ones are confirmed exactly.
        changed = nxt_signature != signature or (
            nxt.exceptAll(current).unionByName(current.exceptAll(nxt)).limit(1).count() > 0
        )
        current, signature = nxt, nxt_signature
        if not changed:
            break
    else:
        raise RuntimeError("connected components did not converge")
    both = current.unionByName(current.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    low = both.groupBy("src").agg(F.min("dst").alias("m"))
    return nodes.join(low, nodes["node"] == low["src"], "left").select(
        "node", F.least(F.col("node"), F.coalesce(F.col("m"), F.col("node"))).alias("label")
    )


def dense_rank_of(values: DataFrame, column: str) -> DataFrame:
    """(column, rank): 0-based rank of each distinct value, computed without a single-task window.

    Values are range-partitioned and sorted; each partition's offset comes
    from the row counts of the partitions before it (one row per partition).
    """
    ordered = stored(
        values.select(column).distinct().orderBy(column)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return ordered.join(F.broadcast(offsets), "_pid").select(
        column, (F.col("_offset") + F.col("_mid") - F.col("_first")).alias("rank")
    )


def with_cells(points: DataFrame, eps: float, numeric_dims: int) -> DataFrame:
    """Points with their ``cell``; points of one cell have the same tail and lie within ``eps`` of each other."""
    side = eps / math.sqrt(max(1, numeric_dims)) * (1 - 1e-6)
    places = [F.floor(F.col("num")[i] / F.lit(side) + 0.5) for i in range(numeric_dims)]
    return points.withColumn("cell", F.xxhash64("cat", *places))


def cell_boxes(points: DataFrame, numeric_dims: int) -> DataFrame:
    """One row per cell: smallest ``uid``, weight, tail, lowest ``w``, tiles, and its box as ``num``, least values first."""
    values = [F.col("num")[i] for i in range(numeric_dims)]
    return points.groupBy("cell").agg(
        F.min("uid").alias("uid"), F.sum("w").alias("w"), F.min("w").alias("lowest"), F.any_value("cat").alias("cat"),
        F.ceil(F.count(F.lit(1)) / F.lit(TILE)).cast("int").alias("parts"),
        F.array(*[F.min(v) for v in values], *[F.max(v) for v in values]).alias("num"))


def box_tile_pairs(boxes: DataFrame, eps: float, numeric_dims: int) -> tuple[DataFrame, DataFrame]:
    """The blocks of the boxes, and their tile pairs within ``eps``."""
    blocks = stored(block_table(boxes, 2 * numeric_dims))
    return blocks, _radius_tile_pairs(blocks, eps)


def over_boxes(boxes: DataFrame, pairs: tuple[DataFrame, DataFrame], kernel, ddl: str) -> DataFrame:
    """What a kernel finds for the boxes of all tile pairs; ``boxes`` brings the columns that the kernel reads."""
    blocks, tps = pairs
    tiles = F.broadcast(blocks.select("cat", "block", "tiles"))
    placed = boxes.join(tiles, "cat").withColumn("tile", F.pmod(F.xxhash64("uid"), F.col("tiles")).cast("int"))
    placed = placed.drop("cat", "tiles")
    return pair_rows(placed, placed, tps).groupBy("batch").applyInPandas(kernel, ddl)


def reached_points(queries: DataFrame, points: DataFrame, boxes: DataFrame, asked: DataFrame, eps: float,
                   numeric_dims: int) -> DataFrame:
    """(uid, n, lowest) per query point and asked cell with a point in reach, see :func:`reached_kernel`.

    Queries and points bring the ``uid`` of their cell's box as ``home``; ``asked`` holds the pairs (a, b, t) of boxes to
    compare. A point of an asked cell travels once, a query once per asked cell whose box it can reach.
    """
    cells = boxes.select(F.col("uid").alias("b"), F.col("num").alias("box"), F.col("parts").alias("tb"))
    gap = F.col("t")
    for i in range(numeric_dims):
        x, low, high = F.col("num")[i], F.col("box")[i], F.col("box")[i + numeric_dims]
        gap += F.pow(F.greatest(low - x, x - high, F.lit(0.0)), F.lit(2.0))
    asking = queries.join(asked.join(cells, "b"), F.col("home") == F.col("a")).where(gap <= eps * eps + SLACK).select(
        "uid", "w", "num", F.lit(0.0).alias("r2"), "b", "tb", "t")
    data = points.join(cells, F.col("home") == F.col("b")).select(
        "uid", "w", "num", F.col("b").alias("block"), F.pmod(F.xxhash64("uid"), F.col("tb")).cast("int").alias("tile"))
    return query_rows(asking, data).groupBy("batch").applyInPandas(
        reached_kernel(eps), "uid bigint, n bigint, lowest bigint")


def _at_home(points: DataFrame, boxes: DataFrame) -> DataFrame:
    return points.join(boxes.select("cell", F.col("uid").alias("home")), "cell")


def core_points(points: DataFrame, eps: float, min_samples: int, numeric_dims: int) -> DataFrame:
    """Points with ``core``: do posts of weight ``min_samples`` lie within ``eps``?

    Most cells have enough posts in cells that lie in reach as a whole. Only points of the others are compared.
    """
    boxes = stored(cell_boxes(points, numeric_dims))
    pairs = box_tile_pairs(boxes, eps, numeric_dims)
    sure = over_boxes(boxes.select("uid", "w", "num", "cat"), pairs, sure_neighbours_kernel(eps), "uid bigint, n bigint")
    crowded = sure.groupBy("uid").agg(F.sum("n").alias("n")).where(F.col("n") >= min_samples).select("uid", F.lit(0).alias("wants"))
    boxes = stored(boxes.join(crowded, "uid", "left").withColumns(
        {"wants": F.coalesce("wants", F.lit(1)), "has": F.lit(0)}))
    asked = stored(over_boxes(boxes.select("uid", "num", "cat", "wants", "has"), pairs, open_pairs_kernel(eps),
                              "a bigint, b bigint, t double"))
    placed = _at_home(points, boxes)
    counts = reached_points(placed, placed, boxes, asked, eps, numeric_dims).groupBy("uid").agg(F.sum("n").alias("n"))
    found = points.join(boxes.select("cell", "wants"), "cell").join(counts, "uid", "left")
    return found.withColumn("core", (F.col("wants") == 0) | (F.coalesce("n", F.lit(0)) >= min_samples)).drop("wants", "n")


def linked_cores(cores: DataFrame, eps: float, numeric_dims: int) -> DataFrame:
    """(uid, label) of core points: the smallest ``uid`` that a chain of core points within ``eps`` of the next leads to.

    Cells that lie in reach as a whole are linked first. Points are compared only between cells still apart after that.
    """
    boxes = stored(cell_boxes(cores, numeric_dims))
    pairs = box_tile_pairs(boxes, eps, numeric_dims)
    nodes = boxes.select(F.col("uid").alias("node"))
    links = stored(over_boxes(boxes.select("uid", "num", "cat"), pairs, sure_links_kernel(eps), "src bigint, dst bigint"))
    groups = stored(connected_components(nodes, links).select(F.col("node").alias("uid"), "label"))
    labelled = boxes.join(groups, "uid").select("uid", "num", "cat", F.col("label").alias("wants"), F.col("label").alias("has"))
    asked = stored(over_boxes(labelled, pairs, open_pairs_kernel(eps), "a bigint, b bigint, t double"))
    placed = stored(_at_home(cores, boxes).join(groups.withColumnRenamed("uid", "home"), "home").withColumn("w", F.col("label")))
    if asked.isEmpty():
        return placed.select("uid", "label")
    met = reached_points(placed, placed, boxes, asked, eps, numeric_dims)
    more = placed.select("uid", F.col("label").alias("src")).join(met, "uid").select("src", F.col("lowest").alias("dst"))
    joined = connected_components(groups.select(F.col("label").alias("node")).distinct(), more)
    return placed.select("uid", F.col("label").alias("node")).join(joined, "node").select("uid", "label")


def lowest_in_reach(queries: DataFrame, cores: DataFrame, eps: float, numeric_dims: int) -> DataFrame:
    """(uid, cluster): for each query point with a core point within ``eps``, the lowest cluster ``w`` of those.

    A core cell in reach as a whole bounds the cluster of all points of a cell. They are compared only with cells that
    could hold a lower one.
    """
    sides = [with_cells(points, eps, numeric_dims) for points in (queries.withColumn("w", F.lit(0).cast("bigint")), cores)]
    named = [cell_boxes(points, numeric_dims).withColumn("uid", F.xxhash64("cell", F.lit(side)))
             for side, points in enumerate(sides)]
    none, never = F.lit(int(NONE)), F.lit(-1).cast("bigint")
    boxes = stored(named[0].withColumns({"has": none, "wants": none}).unionByName(
        named[1].withColumns({"has": F.col("lowest"), "wants": never})))
    pairs = box_tile_pairs(boxes, eps, numeric_dims)
    sure = over_boxes(boxes.select("uid", "num", "cat", "has"), pairs, sure_lowest_kernel(eps), "uid bigint, sure bigint")
    sure = stored(sure.groupBy("uid").agg(F.min("sure").alias("sure")))
    bounded = boxes.join(sure, "uid", "left").withColumn("wants", F.least("wants", "sure"))
    asked = stored(over_boxes(bounded.select("uid", "num", "cat", "has", "wants"), pairs, open_pairs_kernel(eps),
                              "a bigint, b bigint, t double"))
    asking, known = (points.withColumn("home", F.xxhash64("cell", F.lit(side))) for side, points in enumerate(sides))
    met = reached_points(asking, known, boxes, asked, eps, numeric_dims).select("uid", F.col("lowest").alias("cluster"))
    whole = asking.join(sure.withColumnRenamed("uid", "home"), "home").select("uid", F.col("sure").alias("cluster"))
    return met.unionByName(whole).groupBy("uid").agg(F.min("cluster").alias("cluster"))


def clustered_points(vectors: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES,
                     numeric_dims: int = 6) -> tuple[DataFrame, DataFrame]:
    """Density clusters of the distinct vectors, (uid, vec, core, cluster), and the membership (id, uid) of posts.

    A post is core with at least ``min_samples`` posts (itself included)
    within ``eps``. Cores within ``eps`` of each other share a cluster; a
    non-core post within ``eps`` of a core takes the lowest such cluster.
    Clusters are numbered by their smallest core id; noise is -1.
    """
    points, membership = unique_points(vectors, numeric_dims)
    flagged = stored(core_points(with_cells(points, eps, numeric_dims), eps, min_samples, numeric_dims))
    labels = stored(linked_cores(flagged.where("core"), eps, numeric_dims))
    numbered = stored(labels.join(dense_rank_of(labels, "label"), "label").select("uid", F.col("rank").alias("cluster")))
    cores = flagged.drop("w").join(numbered.withColumnRenamed("cluster", "w"), "uid").select("uid", "w", "num", "cat")
    border = lowest_in_reach(flagged.where("NOT core").select("uid", "num", "cat"), cores, eps, numeric_dims)
    clustered = flagged.join(numbered.unionByName(border), "uid", "left").select(
        "uid", "vec", "core", F.coalesce(F.col("cluster"), F.lit(-1)).cast("bigint").alias("cluster"))
    return clustered, membership


def dbscan(vectors: DataFrame, eps: float = EPS, min_samples: int = MIN_SAMPLES, numeric_dims: int = 6) -> DataFrame:
    """(id, cluster): the density cluster of every post, see :func:`clustered_points`."""
    clustered, membership = clustered_points(vectors, eps, min_samples, numeric_dims)
    return membership.join(clustered.select("uid", "cluster"), "uid").select("id", "cluster")


def nearest_clusters(vectors: DataFrame, cores: DataFrame, eps: float = EPS, numeric_dims: int = 6) -> DataFrame:
    """(id, cluster): for each new vector the lowest cluster with a core point within ``eps``, else -1.

    ``cores`` holds the core points of a clustering, (vec, cluster). Only they are searched; nothing is clustered again.
    """
    queries, membership = unique_points(vectors, numeric_dims)
    known = cores.select(F.monotonically_increasing_id().alias("uid"), F.col("cluster").alias("w"),
                         F.slice("vec", 1, numeric_dims).alias("num"),
                         F.slice("vec", numeric_dims + 1, F.size("vec")).alias("cat"))
    lowest = lowest_in_reach(queries.select("uid", "num", "cat"), stored(known), eps, numeric_dims)
    return membership.join(lowest, "uid", "left").select("id", F.coalesce("cluster", F.lit(-1)).cast("bigint").alias("cluster"))
