"""Second-order gradient boosting of depth-limited trees, as Spark jobs.

One learner covers two model families:

* per-node trees (each node picks its own split), with L2 leaf penalty,
  minimum split gain and minimum child hessian, row and column sampling;
* symmetric trees (one split per level shared by all nodes, chosen by gain
  summed over the level's nodes), with Bernoulli row sampling and early
  stopping on an evaluation set.

Distributed layout (after Chen and Guestrin, 2016):

1. Features are binned once by quantiles of the training rows (31 edges, 32
   bins, plus a bin for missing values) and stored as one byte each, in blocks
   of many rows that hold one feature after the other. A pass then handles
   whole columns at a time, and Spark hands over blocks instead of rows.
   The blocks lie in equal shares on all cores and stay in memory.
2. Each tree level is one pass over the stored blocks. A task adds up gradients
   and hessians by (node, feature, bin) with NumPy and gives one vector, whose
   size is independent of the row count; the plan is the same every time, and
   the trees travel as data. Of two siblings only the one with less weight is
   counted, and the other is what its parent has left. Features with few bins
   are counted together, by their combined bin.
3. The driver picks splits from the summed vector; trees stay small objects.
4. A row's margin is its last stored margin plus the trees grown since. Every
   few rounds all margins are stored anew, and the copy before is removed.
5. Row sampling is a seeded hash of (seed, round, row id), so it does not
   depend on partitioning and is identical on task retry.

Losses for the stopping rule and the training curve ride along in the first
pass of the next round, so they cost no extra pass.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.operators.models.moments import summed_blocks
from riskloom.operators.quantiles import quantile_edges
from riskloom.sources.staging import Staging

#: Stored byte of a missing value; other values have their bin plus 1.
MISSING = 0
#: Rows in a block at most.
BLOCK_ROWS = 50_000
#: Bytes of blocks that one task reads, roughly at most.
TASK_BYTES = 128 << 20
#: Combined bins of features that are counted together at most.
JOINT_BINS = 1_100


@dataclass(frozen=True)
class BoostingParams:
    n_rounds: int
    max_depth: int = 4
    learning_rate: float = 0.1
    reg_lambda: float = 1.0
    min_split_gain: float = 0.0
    min_child_hessian: float = 0.0
    row_fraction: float = 1.0
    col_fraction: float = 1.0
    symmetric: bool = False
    n_bins: int = 32
    seed: int = 42
    early_stopping_rounds: int | None = None
    checkpoint_every: int = 10


# Second-order boosted trees: 100 rounds, depth 4, rate 0.1, lambda 1, gain above
# 0.5, child hessian at least 5, 60% of rows and of features per round.
PER_NODE_PRESET = BoostingParams(
    n_rounds=100,
    max_depth=4,
    learning_rate=0.1,
    reg_lambda=1.0,
    min_split_gain=0.5,
    min_child_hessian=5.0,
    row_fraction=0.6,
    col_fraction=0.6,
)

# Symmetric trees: up to 500 rounds, depth 4, rate 0.1, L2 leaf penalty 3,
# Bernoulli 80% of rows, early stopping after 50 rounds without improvement.
SYMMETRIC_PRESET = BoostingParams(
    n_rounds=500,
    max_depth=4,
    learning_rate=0.1,
    reg_lambda=3.0,
    row_fraction=0.8,
    symmetric=True,
    early_stopping_rounds=50,
)


@dataclass
class Tree:
    """Heap-ordered tree: node n has children 2n+1 (left) and 2n+2 (right).

    ``splits`` maps an internal node to (feature index, threshold, missing goes left);
    a row goes left when its value is <= threshold. ``leaves`` maps leaf nodes to
    the value added to the margin (learning rate included). ``gains`` holds by how
    much each split lowered the loss in its node.
    """

    splits: dict[int, tuple[int, float, bool]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def to_json(self) -> dict:
        return {
            "splits": {str(k): [v[0], v[1], v[2]] for k, v in self.splits.items()},
            "leaves": {str(k): v for k, v in self.leaves.items()},
            "gains": {str(k): v for k, v in self.gains.items()},
        }

    @classmethod
    def from_json(cls, data: dict) -> "Tree":
        return cls(
            {int(k): (int(v[0]), float(v[1]), bool(v[2])) for k, v in data["splits"].items()},
            {int(k): float(v) for k, v in data["leaves"].items()},
            {int(k): float(v) for k, v in data.get("gains", {}).items()},
        )

    def walk(self, x: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """The node in which each row of ``x`` ends."""
        node = np.zeros(len(x), np.int64)
        if not self.splits:
            return node
        size = 2 * max(self.splits) + 3
        feature, limit, miss_left = np.full(size, -1), np.zeros(size), np.zeros(size, bool)
        for n, split in self.splits.items():
            feature[n], limit[n], miss_left[n] = split
        rows = np.arange(len(x))
        while len(rows):
            at = node[rows]
            inner = feature[at] >= 0
            rows, at = rows[inner], at[inner]
            used = feature[at]
            left = np.where(missing[rows, used], miss_left[at], x[rows, used] <= limit[at])
            node[rows] = 2 * at + 2 - left
        return node

    def values(self, x: np.ndarray, missing: np.ndarray) -> np.ndarray:
        """What the tree adds to each row's margin."""
        value = np.zeros(2 * max(self.splits, default=0) + 3)
        value[list(self.leaves)] = list(self.leaves.values())
        return value[self.walk(x, missing)]


@dataclass
class TreeEnsemble:
    """Boosted trees over named features; score = sigmoid(sum of leaf values)."""

    features: list[str]
    trees: list[Tree]
    base_margin: float = 0.0

    def to_json(self) -> dict:
        return {"features": self.features, "base_margin": self.base_margin, "trees": [t.to_json() for t in self.trees]}

    @classmethod
    def from_json(cls, data: dict) -> "TreeEnsemble":
        return cls(list(data["features"]), [Tree.from_json(t) for t in data["trees"]], float(data["base_margin"]))

    def margin_numpy(self, x: np.ndarray) -> np.ndarray:
        """Margins for a dense batch (rows x features, NaN for missing)."""
        missing = np.isnan(x)
        return self.base_margin + sum((t.values(x, missing) for t in self.trees), np.zeros(len(x)))

    def importances(self) -> dict[str, float]:
        """The summed gain of all splits on each feature."""
        out = dict.fromkeys(self.features, 0.0)
        for tree in self.trees:
            for n, (f, _, _) in tree.splits.items():
                out[self.features[f]] += tree.gains.get(n, 0.0)
        return out

    def score(self, df: DataFrame, score_col: str = "score") -> DataFrame:
        """Append sigmoid(margin) to every row, scored in Arrow batches.

        Rows are scored where they are (no shuffle); each batch becomes one
        dense array, and every tree is applied with vectorised comparisons.
        """
        feats = self.features
        model = self
        out_schema = T.StructType(df.schema.fields + [T.StructField(score_col, T.DoubleType())])

        def run(batches):
            for pdf in batches:
                x = pdf[feats].to_numpy(dtype=float, na_value=np.nan)
                m = model.margin_numpy(x)
                pdf = pdf.copy()
                pdf[score_col] = 1.0 / (1.0 + np.exp(-m))
                yield pdf

        return df.mapInPandas(run, out_schema)


# ------------------------------------------------------------------ training


@dataclass
class BoostingResult:
    model: TreeEnsemble
    train_loss: list[float]
    eval_loss: list[float]
    kept_rounds: int
    rounds_trained: int


def _gain(gl, hl, gr, hr, lam):
    return gl * gl / (hl + lam) + gr * gr / (hr + lam) - (gl + gr) ** 2 / (hl + hr + lam)


def _draw(key: np.ndarray, seed: int, round_: int) -> np.ndarray:
    """A number from 0 to 1 for each row key, fixed by seed and round."""
    salt = np.random.SeedSequence([seed, round_]).generate_state(1, np.uint64)
    x = key.view(np.uint64) ^ salt
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return ((x ^ (x >> np.uint64(31))) >> np.uint64(11)) / float(1 << 53)


def _loss(y: np.ndarray, z: np.ndarray) -> np.ndarray:
    """Logistic loss of 0/1 labels at margins, in its stable form."""
    return np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0) - y * z


STATE = "n long, key binary, train binary, y binary, weight binary, bins binary, margin binary"
_TYPES = {"key": np.int64, "train": np.bool_, "y": np.uint8, "weight": np.float64, "bins": np.uint8, "margin": np.float64}
#: Bytes of a row without its bins.
_ROW_BYTES = sum(np.dtype(kind).itemsize for name, kind in _TYPES.items() if name != "bins")
#: Every pass reads all blocks, so they are kept ready for use.
_KEPT = StorageLevel.MEMORY_AND_DISK_DESER


def _spread(blocks: DataFrame, size: int) -> RDD[pa.RecordBatch]:
    """The blocks, ``size`` bytes in all, in equal shares for all cores and in a fixed order."""
    cores = blocks.sparkSession.sparkContext.defaultParallelism
    shares = blocks.repartition(cores * max(1, math.ceil(size / cores / TASK_BYTES))).sortWithinPartitions("key")
    schema = pa.schema([("n", pa.int64()), *[(name, pa.binary()) for name in _TYPES]])
    return shares.rdd.map(lambda row: pa.RecordBatch.from_pylist([row.asDict()], schema))


def _packed(blocks: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    columns = [pa.array([b[name].tobytes() for b in blocks], pa.binary()) for name in _TYPES]
    return pa.RecordBatch.from_arrays([pa.array([len(b["y"]) for b in blocks], pa.int64()), *columns], ["n", *_TYPES])


def _blocks(batch: pa.RecordBatch) -> Iterator[dict[str, np.ndarray]]:
    """The arrays of each block, as views; ``bins`` has one row for each feature."""
    columns = {}
    for name in _TYPES:
        column = batch.column(name)
        _, offsets, data = column.buffers()
        columns[name] = np.frombuffer(offsets, np.int32)[column.offset :], np.frombuffer(data, np.uint8)
    for i, n in enumerate(batch.column("n").to_pylist()):
        block = {name: data[at[i] : at[i + 1]].view(_TYPES[name]) for name, (at, data) in columns.items()}
        yield block | {"bins": block["bins"].reshape(-1, n)}


def _binned(frame: DataFrame, features: list[str], edges: dict[str, list[float]]) -> DataFrame:
    """Blocks of rows with one byte for each feature (1 and the number of edges below its value) and a margin of 0."""

    def block(rows: pa.Table) -> pa.RecordBatch:
        bins = np.empty((len(features), rows.num_rows), np.uint8)
        for i, f in enumerate(features):
            x = rows.column(f"f{i}").to_numpy().astype(float)
            bins[i] = np.where(np.isnan(x), MISSING, np.searchsorted(edges[f], x, side="left") + 1)
        kept = {name: rows.column(name).to_numpy().astype(_TYPES[name]) for name in ("key", "train", "y", "weight")}
        return _packed([kept | {"bins": bins, "margin": np.zeros(rows.num_rows)}])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(start, BLOCK_ROWS)
                if n + part.num_rows > BLOCK_ROWS:
                    yield block(pa.Table.from_batches(waiting))
                    waiting, n = [], 0
                waiting.append(part)
                n += part.num_rows
        if n:
            yield block(pa.Table.from_batches(waiting))

    values = [F.col(f"`{f}`").cast("double").alias(f"f{i}") for i, f in enumerate(features)]
    return frame.select("key", "train", "y", "weight", *values).mapInArrow(run, STATE)


class _BinWalk:
    """A tree over bins, applied to whole columns of them."""

    def __init__(self, tree: Tree):
        size = 2 * max(tree.splits, default=0) + 3
        self.kind = np.min_scalar_type(size)
        self.value = np.zeros(size)
        self.value[list(tree.leaves)] = list(tree.leaves.values())
        # Levels whose nodes all have the same split move every row at once.
        self.shared, rest = [], dict(tree.splits)
        while len(own := {rest.get(n) for n in range(2 ** len(self.shared) - 1, 2 ** (len(self.shared) + 1) - 1)}) == 1 and None not in own:
            for n in range(2 ** len(self.shared) - 1, 2 ** (len(self.shared) + 1) - 1):
                del rest[n]
            self.shared += own
        self.splits = sorted(rest.items())

    def _right(self, bins: np.ndarray, split: tuple[int, int, bool]) -> np.ndarray:
        """1 for rows that go right, else 0."""
        f, k, miss_left = split
        right = bins[f] > k + 1
        return (right if miss_left else right | (bins[f] == MISSING)).view(np.uint8)

    def __call__(self, bins: np.ndarray) -> np.ndarray:
        """The node in which each row ends."""
        node, sides = np.zeros(bins.shape[1], self.kind), {}
        for split in self.shared:
            node += node
            node += self._right(bins, split) + self.kind.type(1)
        for n, split in self.splits:
            if split not in sides:
                sides[split] = self._right(bins, split)
            # From n to 2n + 1 on the left and 2n + 2 on the right.
            node += (node == n).view(np.uint8) * (sides[split] + self.kind.type(n + 1))
        return node


def _margins(block: dict[str, np.ndarray], grown: list[_BinWalk], rows: np.ndarray | slice = slice(None)) -> np.ndarray:
    """Current margins of some rows; the trees in ``grown`` are not in the stored ones yet."""
    z = block["margin"][rows].copy()
    for walk in grown:
        z += walk.value.take(walk(block["bins"])[rows], mode="clip")
    return z


def _losses(block: dict[str, np.ndarray], z: np.ndarray) -> tuple[float, ...]:
    """Loss and rows of the training rows, then weighted loss and weight of the others."""
    train, weight, loss = block["train"], block["weight"], _loss(block["y"], z)
    return loss[train].sum(), train.sum(), (weight * loss)[~train].sum(), weight[~train].sum()


def _counted_together(bins: list[int]) -> list[list[int]]:
    """Positions of features, in groups with at most ``JOINT_BINS`` combinations of their bins."""
    groups, size = [], JOINT_BINS + 1
    for i in sorted(range(len(bins)), key=bins.__getitem__):
        if size * bins[i] > JOINT_BINS:
            groups.append([])
            size = 1
        groups[-1].append(i)
        size *= bins[i]
    return groups


@dataclass
class _Level:
    """What one pass over the blocks adds up: losses if wanted, and histograms of some nodes of the growing tree."""

    n_bins: int
    grown: list[_BinWalk]
    tree: _BinWalk
    nodes: list[int]
    chosen: list[int]
    n_edges: np.ndarray
    with_loss: bool
    round_: int
    seed: int
    row_fraction: float

    @property
    def size(self) -> int:
        return 4 + 2 * len(self.nodes) * len(self.chosen) * (self.n_bins + 1)

    def __call__(self, batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(self.size)
        sizes = [int(n) + 2 for n in self.n_edges]
        groups = _counted_together(sizes) if self.nodes else []
        joint = [np.zeros((2, len(self.nodes) * math.prod(sizes[i] for i in group))) for group in groups]
        for block in _blocks(batch):
            z = None
            if self.with_loss:
                z = _margins(block, self.grown)
                total[:4] += _losses(block, z)
            if groups:
                self._count(block, z, sizes, groups, joint)
        out = total[4:].reshape(2, len(self.chosen), len(self.nodes), self.n_bins + 1)
        for group, sums in zip(groups, joint, strict=True):
            sums = sums.reshape(2, len(self.nodes), *[sizes[i] for i in group])
            for axis, i in enumerate(group, 2):
                own = sums.sum(axis=tuple(a for a in range(2, sums.ndim) if a != axis))
                out[:, i, :, : sizes[i] - 1], out[:, i, :, -1] = own[..., 1:], own[..., MISSING]
        return total

    def _count(
        self, block: dict[str, np.ndarray], z: np.ndarray | None, sizes: list[int], groups: list[list[int]], joint: list[np.ndarray]
    ) -> None:
        """Add the block's gradients and hessians to ``joint``, by node and combined bin of each group; ``z`` has its margins, if known."""
        node = self.tree(block["bins"])
        rows = np.flatnonzero(block["train"] & np.logical_or.reduce([node == n for n in self.nodes]))
        if self.row_fraction < 1:
            rows = rows[_draw(block["key"].take(rows), self.seed, self.round_) < self.row_fraction]
        z = _margins(block, self.grown, rows) if z is None else z.take(rows)
        weight, p = block["weight"].take(rows), 1 / (1 + np.exp(-z))
        g = weight * (p - block["y"].take(rows))
        h = weight * p * (1 - p)
        slots = np.zeros(len(self.tree.value), np.intp)
        slots[self.nodes] = np.arange(len(self.nodes))
        slot = slots.take(node.take(rows))
        for group, sums in zip(groups, joint, strict=True):
            # Whole columns are combined first, so that rows are picked once for each group.
            code = block["bins"][self.chosen[group[0]]].astype(np.uint16)
            for i in group[1:]:
                code *= np.uint16(sizes[i])
                code += block["bins"][self.chosen[i]]
            at = code.take(rows).astype(np.intp)
            if len(self.nodes) > 1:
                at += slot * math.prod(sizes[i] for i in group)
            sums += np.bincount(at, g, sums.shape[1]), np.bincount(at, h, sums.shape[1])

    def histograms(self, total: np.ndarray) -> dict[int, np.ndarray]:
        """For each node, gradients and hessians by chosen feature and bin; missing values come last."""
        by_node = total[4:].reshape(2, len(self.chosen), len(self.nodes), self.n_bins + 1).transpose(2, 0, 1, 3)
        return dict(zip(self.nodes, by_node, strict=True))


@dataclass
class _Split:
    """The split of one node into bins up to ``bin`` and the rest, with both sides' sums of gradients and hessians."""

    feature: int
    bin: int
    miss_left: bool
    gain: float
    left: tuple[float, float]
    right: tuple[float, float]


def _candidates(hist: np.ndarray, n_edges: np.ndarray, lam: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gain, and left and right sums, of each (feature, side of missing values, bin); impossible splits gain -inf."""
    below = np.cumsum(hist[:, :, :-2], axis=2)[:, :, None]
    left = np.concatenate([below, below + hist[:, :, None, -1:]], axis=2)
    right = hist.sum(axis=2)[:, :, None, None] - left
    gain = _gain(*left, *right, lam)
    gain[np.broadcast_to(np.arange(gain.shape[2]) >= n_edges[:, None, None], gain.shape)] = -np.inf
    return gain, left, right


def _best_splits(hists: dict[int, np.ndarray], chosen: list[int], n_edges: np.ndarray, params: BoostingParams) -> dict[int, _Split]:
    """The split of every node that gets one: its own best, or the level's best for symmetric trees."""
    found = {n: _candidates(hist, n_edges, params.reg_lambda) for n, hist in hists.items()}
    if params.symmetric and found:
        level = sum(gain for gain, _, _ in found.values())
        score = dict.fromkeys(found, level)
    else:
        enough = {n: (left[1] >= params.min_child_hessian) & (right[1] >= params.min_child_hessian) for n, (_, left, right) in found.items()}
        score = {n: np.where(enough[n] & (gain > params.min_split_gain), gain, -np.inf) for n, (gain, _, _) in found.items()}
    out = {}
    for n, (gain, left, right) in found.items():
        if score[n].size and np.isfinite(score[n].max()):
            at = np.unravel_index(score[n].argmax(), gain.shape)
            sums = (tuple(side[(slice(None), *at)]) for side in (left, right))
            out[n] = _Split(chosen[at[0]], int(at[2]), bool(at[1]), float(gain[at]), *sums)
    return out


def fit_boosting(
    frame: DataFrame,
    features: list[str],
    label: str,
    is_train: Column,
    weight: Column,
    row_id: str,
    params: BoostingParams,
    eval_weight: Column | None = None,
) -> BoostingResult:
    """Grow boosted trees on the rows where ``is_train`` holds.

    Rows where it does not hold form the evaluation set, used for the loss
    curve and, with ``early_stopping_rounds``, for stopping; they are
    weighted by ``eval_weight`` (default 1). The training loss curve is the
    unweighted log loss over all training rows.

    Working copies of the binned rows lie in the output folder until the fit ends.
    """
    edges = {f: sorted(set(v)) for f, v in quantile_edges(frame.where(is_train), features, params.n_bins).items()}
    staging = Staging(frame.sparkSession, "boosting")
    own = frame.select(
        F.xxhash64(F.col(f"`{row_id}`")).alias("key"),
        is_train.alias("train"),
        F.col(f"`{label}`").cast("double").alias("y"),
        F.when(is_train, weight).otherwise(F.lit(1.0) if eval_weight is None else eval_weight).cast("double").alias("weight"),
        *[F.col(f"`{f}`") for f in features],
    )
    state = staging.keep(_spread(_binned(own, features, edges), frame.count() * (len(features) + _ROW_BYTES)).persist(_KEPT))
    trees: list[Tree] = []
    grown: list[_BinWalk] = []
    losses: list[tuple[float, float]] = []
    kept, stopped = 0, False

    def add_up(tree: Tree, nodes: list[int], chosen: list[int], round_: int) -> dict[int, np.ndarray]:
        n_edges = np.array([len(edges[features[f]]) for f in chosen])
        behind = len(losses) < len(trees)
        level = _Level(params.n_bins, grown, _BinWalk(tree), nodes, chosen, n_edges, behind, round_, params.seed, params.row_fraction)
        total = summed_blocks(state, level, level.size)
        if behind:
            losses.append(tuple(total[i] / total[i + 1] if total[i + 1] else math.nan for i in (0, 2)))
        return level.histograms(total)

    def enough() -> bool:
        """Whether the evaluation loss has not improved for too many rounds."""
        nonlocal kept
        if params.early_stopping_rounds is None:
            kept = len(trees)
            return False
        if trees and (kept == 0 or losses[-1][1] < losses[kept - 1][1]):
            kept = len(trees)
        return len(trees) - kept >= params.early_stopping_rounds

    for round_ in range(1, params.n_rounds + 1):
        chosen = list(range(len(features)))
        if params.col_fraction < 1:
            rng = np.random.default_rng([params.seed, round_])
            chosen = sorted(rng.choice(len(features), max(1, int(params.col_fraction * len(features))), replace=False).tolist())
        n_edges = np.array([len(edges[features[f]]) for f in chosen])
        tree = Tree()
        hists = add_up(tree, [0], chosen, round_)
        stopped = enough()
        if stopped:
            break
        sums = {0: tuple(hists[0][:, 0].sum(axis=1))}
        for level in range(params.max_depth):
            splits = _best_splits(hists, chosen, n_edges, params)
            for n, split in splits.items():
                tree.splits[n] = (split.feature, split.bin, split.miss_left)
                tree.gains[n] = split.gain
                sums[2 * n + 1], sums[2 * n + 2] = split.left, split.right
            if not splits or level == params.max_depth - 1:
                break
            # Only the lighter child is counted; its sibling is the rest of their parent.
            lighter = {n: 2 * n + 1 if split.left[1] <= split.right[1] else 2 * n + 2 for n, split in splits.items()}
            counted = add_up(tree, sorted(lighter.values()), chosen, round_)
            hists = {child: h for n, small in lighter.items() for child, h in ((small, counted[small]), (4 * n + 3 - small, hists[n] - counted[small]))}
        for n in _leaf_ids(tree):
            g, h = sums[n]
            tree.leaves[n] = -params.learning_rate * float(g / (h + params.reg_lambda))
        trees.append(tree)
        grown.append(_BinWalk(tree))
        if round_ % params.checkpoint_every == 0:
            before, state = state, staging.keep(_with_margins(state, grown).persist(_KEPT))
            grown = []
            before.unpersist()
            staging.drop(keep=1)
    if not stopped:
        add_up(Tree(), [], [], 0)
        enough()
    state.unpersist()
    staging.drop()
    model = TreeEnsemble(list(features), [_to_thresholds(t, features, edges) for t in trees[:kept]])
    return BoostingResult(model, [t for t, _ in losses], [e for _, e in losses], kept, len(trees))


def _with_margins(state: RDD[pa.RecordBatch], grown: list[_BinWalk]) -> RDD[pa.RecordBatch]:
    """The blocks with the values of ``grown`` in their margins."""
    return state.map(lambda batch: _packed([block | {"margin": _margins(block, grown)} for block in _blocks(batch)]))


def _leaf_ids(tree: Tree) -> list[int]:
    """Nodes that are reached but not split."""
    children = {c for n in tree.splits for c in (2 * n + 1, 2 * n + 2)}
    return sorted((children | {0}) - set(tree.splits))


def _to_thresholds(tree: Tree, features: list[str], edges: dict[str, list[float]]) -> Tree:
    """Bin splits (go left when bin <= k) as value splits (go left when x <= edge k)."""
    splits = {n: (j, float(edges[features[j]][k]), miss) for n, (j, k, miss) in tree.splits.items()}
    return Tree(splits, dict(tree.leaves), dict(tree.gains))
