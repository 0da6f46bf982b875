"""Random forest training for large datasets with sparse one-hot features, where each row sets only two slots.

MLlib's trainer stores a bin for every feature slot of every row, so its cost is rows times categories, and both grow
with the table. Here a row holds only its binned numeric features and active slots. Each level of the forest is one
aggregation: tasks count the rows each candidate split would send right, and Spark sums them and picks the best splits.
Most slots encode rare parties, so evaluating or applying a party split touches only that party's rows.

The algorithm matches MLlib's: a Poisson bootstrap per tree, sqrt(number of slots) candidate features per node,
and weighted Gini gain. The result is a standard MLlib model that can be saved, loaded and applied as usual.
"""

import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.model.features import CATEGORICAL_INPUTS, ClassCounts
from tallyhouse.operators.frames import cached, create_local_df
from tallyhouse.schemas import GOLD_IDS, to_ddl
from tallyhouse.session import new_scratch_path

ROWS_PER_TASK = 250_000

_SPLIT_COUNT_COLUMNS = dict.fromkeys(
    ["tree", "node", "slot", "bin", "lost", "won"], "bigint"
)
_MLLIB_NODE_SCHEMA = (
    "struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, rawCount: bigint, "
    "gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class Node:
    """A tree node with its bootstrap class counts. ``candidates`` is set only during the node's split search.

    Rows whose value in ``slot`` exceeds ``bin`` go to the right child, at index ``left + 1`` in the tree's node list.
    """

    lost: int = 0
    won: int = 0
    candidates: np.ndarray | None = None
    slot: int = -1
    bin: int = 0
    gain: float = -1.0
    left: int = -1


def _bin_features(
    rows: DataFrame,
    thresholds: dict[str, list[float]],
    categories: Sequence[str],
    seed: int,
) -> DataFrame:
    """Encode each row as its bootstrap hash (``lot``), label, numeric feature bins and active one-hot slots."""
    bin_columns = [f"bin_{name}" for name in thresholds]
    slot_columns = [f"slot_{name}" for name in CATEGORICAL_INPUTS]
    if thresholds:
        splits = [
            [-math.inf, *np.nextafter(bounds, math.inf).tolist(), math.inf]
            for bounds in thresholds.values()
        ]
        rows = Bucketizer(
            splitsArray=splits, inputCols=list(thresholds), outputCols=bin_columns
        ).transform(rows)
    for index, slot_column in enumerate(slot_columns):
        # Safe to broadcast: the lookup has at most MAX_CATEGORIES rows.
        lookup_df = create_local_df(
            rows.sparkSession,
            enumerate(categories, len(bin_columns)),
            {slot_column: "int", "category": "string"},
        )
        rows = rows.withColumn("category", F.get("categories", index)).join(
            F.broadcast(lookup_df), "category"
        )
    row_hash = F.xxhash64(F.lit("bootstrap"), F.lit(seed), *GOLD_IDS).alias("lot")
    return rows.select(
        row_hash,
        *(F.col(name).cast("smallint") for name in ["won", *bin_columns]),
        *slot_columns,
    )


def _serialize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each Arrow batch to one binary value, so every level can reuse the cache without reconverting rows."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _apply_to_deserialized(
    step: Callable, packed: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks = (block.as_py() for batch in packed for block in batch["block"])
    return step(batch for block in blocks for batch in pa.ipc.open_stream(block))


class _PartitionRows:
    """One partition's rows, sorted by party and label so that each (party, label) pair is a contiguous run.

    Each input is encoded as ``2 * value + label``. A node's sample is given by ``copies``, the bootstrap count of each
    row from offset ``start`` onward, with 0 for rows that don't reach the node.
    """

    def __init__(self, table: pa.Table, input_of: np.ndarray, bins: int):
        row_hashes, won, *inputs = (column.to_numpy() for column in table.columns)
        self.input_of = input_of
        self.bins = bins
        self.party = len(inputs) - len(CATEGORICAL_INPUTS)
        order = np.argsort(inputs[self.party] * 2 + won)
        self.lots = row_hashes[order]
        self.won = won[order].astype(np.uint8)
        self.inputs = [(values * 2 + won)[order] for values in inputs]
        self.runs = np.searchsorted(
            self.inputs[self.party], np.arange(2 * len(input_of) + 1)
        )

    def open_nodes(
        self, tree: list[Node], bootstrap_counts: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (node id, start, copies) for each node awaiting a split. May modify ``bootstrap_counts`` in place."""
        stack = [(0, 0, bootstrap_counts)]
        while stack:
            node_id, start, copies = stack.pop()
            node = tree[node_id]
            if node.candidates is not None:
                yield node_id, start, copies
            elif node.left > 0 and self.input_of[node.slot] == self.party:
                low, high = (
                    max(self.runs[2 * slot] - start, 0)
                    for slot in (node.slot, node.slot + 1)
                )
                if copies[low:high].any():
                    stack.append((node.left + 1, start + low, copies[low:high].copy()))
                    copies[low:high] = 0
                stack.append((node.left, start, copies))
            elif node.left > 0:
                values = (
                    self.inputs[self.input_of[node.slot]][start : start + len(copies)]
                    >> 1
                )
                right_copies = copies * (
                    values > node.bin if node.slot < self.party else values == node.slot
                )
                stack += [
                    (node.left, start, copies - right_copies),
                    (node.left + 1, start, right_copies),
                ]

    def _of_parties(
        self, slots: np.ndarray, start: int, copies: np.ndarray
    ) -> np.ndarray:
        """Return a node's class counts for each party slot, scanning only those parties' runs."""
        run_ids = (2 * slots[:, None] + [0, 1]).ravel()
        run_starts = np.maximum(self.runs[run_ids] - start, 0)
        run_lengths = np.maximum(
            np.minimum(self.runs[run_ids + 1] - start, len(copies)) - run_starts, 0
        )
        run_indices = np.repeat(np.arange(len(run_ids)), run_lengths)
        row_indices = (
            np.arange(len(run_indices))
            + (run_starts + run_lengths - run_lengths.cumsum())[run_indices]
        )
        return np.bincount(run_indices, copies[row_indices], len(run_ids)).reshape(
            -1, 2
        )

    def splits(
        self, candidates: np.ndarray, start: int, copies: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (slots, bins, right-child class counts) for a node's candidate splits."""
        row_slice = slice(start, start + len(copies))
        columns = self.input_of[candidates]
        won = int((copies * self.won[row_slice]).sum(dtype=np.uint32))
        node_counts = np.array([int(copies.sum(dtype=np.uint32)) - won, won])
        if not node_counts.any():
            return
        yield -1, 0, node_counts[None]
        party_slots = candidates[columns == self.party]
        yield party_slots, 0, self._of_parties(party_slots, start, copies)
        if other_columns := set(columns.tolist()) - {self.party}:
            row_indices = np.flatnonzero(copies > 0)
            weights = copies[row_indices].astype(float)
            for column in other_columns:
                size = self.bins if column < self.party else len(self.input_of)
                counts = np.bincount(
                    self.inputs[column][row_slice][row_indices], weights, 2 * size
                ).reshape(size, 2)
                if column < self.party:
                    yield column, np.arange(size), node_counts - counts.cumsum(axis=0)
                else:
                    slots = candidates[columns == column]
                    yield slots, 0, counts[slots]


def _count_split_labels(
    trees: list[list[Node]],
    salts: np.ndarray,
    input_of: np.ndarray,
    bins: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's right-child class counts for each candidate split. Slot -1 holds the node's totals."""
    if not (batch_list := list(batches)):
        return
    rows = _PartitionRows(pa.Table.from_batches(batch_list), input_of, bins)
    poisson_cdf = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
    poisson_lookup = np.searchsorted(
        poisson_cdf, (np.arange(2**16) + 0.5) / 2**16
    ).astype(np.uint8)
    salted_hashes = np.empty(len(rows.lots), np.uint64)
    for tree_id, (tree, salt) in enumerate(zip(trees, salts, strict=True)):
        np.multiply(rows.lots, salt, out=salted_hashes.view(np.int64))
        salted_hashes >>= 48
        chunks = []
        for node_id, start, copies in rows.open_nodes(
            tree, poisson_lookup.take(salted_hashes.view(np.int64))
        ):
            for slot, split_bin, right_counts in rows.splits(
                tree[node_id].candidates, start, copies
            ):
                chunk = np.empty(
                    (len(right_counts), len(_SPLIT_COUNT_COLUMNS)), np.int64
                )
                chunk[:, :2], chunk[:, 2], chunk[:, 3], chunk[:, 4:] = (
                    (tree_id, node_id),
                    slot,
                    split_bin,
                    right_counts,
                )
                chunks.append(chunk)
        if chunks:
            counts = np.concatenate(chunks)
            yield pa.record_batch(
                list(counts[counts[:, 4:].any(axis=1)].T),
                names=list(_SPLIT_COUNT_COLUMNS),
            )


def _find_best_splits(counts_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return each node's best split and its ``gain`` (0 if there is none). Ties go to the lowest slot and bin."""

    def weighted_impurity(lost: Column, won: Column) -> Column:
        return F.try_divide(
            2 * (lost * weights[0]) * (won * weights[1]),
            lost * weights[0] + won * weights[1],
        )

    node_window = Window.partitionBy("tree", "node")
    totals_df = counts_df.groupBy("tree", "node", "slot", "bin").agg(
        F.sum("lost").alias("lost"), F.sum("won").alias("won")
    )
    splits_df = totals_df.withColumns(
        {
            "all_lost": F.max("lost").over(node_window),
            "all_won": F.max("won").over(node_window),
        }
    )
    lost, won, all_lost, all_won = map(F.col, ("lost", "won", "all_lost", "all_won"))
    impurity_decrease = (
        weighted_impurity(all_lost, all_won)
        - weighted_impurity(lost, won)
        - weighted_impurity(all_lost - lost, all_won - won)
    )
    gains_df = splits_df.withColumn(
        "gain",
        F.zeroifnull(
            impurity_decrease / (all_lost * weights[0] + all_won * weights[1])
        ),
    )
    rank = F.row_number().over(node_window.orderBy(F.desc("gain"), "slot", "bin"))
    return gains_df.withColumn("place", rank).filter("place = 1")


def _to_mllib_node(
    place: int, node: Node, thresholds: list[list[float]], weights: Sequence[float]
) -> tuple:
    lost = node.lost * weights[0]
    won = node.won * weights[1]
    impurity = 2 * lost * won / (lost + won) ** 2 if lost and won else 0.0
    children, split = (-1, -1), (-1, [], -1)
    if node.left > 0:
        threshold = (
            thresholds[node.slot][node.bin] if node.slot < len(thresholds) else 0.5
        )
        children = (node.left, node.left + 1)
        split = (node.slot, [threshold], -1)
    return (
        place,
        float(won > lost),
        impurity,
        [lost, won],
        node.lost + node.won,
        node.gain,
        *children,
        split,
    )


def _to_mllib_model(
    spark: SparkSession,
    classifier: RandomForestClassifier,
    nodes: list[tuple[int, tuple]],
    width: int,
) -> RandomForestClassificationModel:
    """Write the nodes in MLlib's persistence format and load them back as a random forest model."""

    def build_metadata(class_name: str, params: dict, **extra_fields: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **header,
                "uid": classifier.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **extra_fields,
            }
        )

    model_dir = new_scratch_path(spark, "forest")
    num_trees = classifier.getNumTrees()
    params = {
        param.name: value for param, value in classifier.extractParamMap().items()
    }
    forest_metadata = build_metadata(
        "RandomForestClassificationModel",
        params,
        numFeatures=width,
        numClasses=2,
        numTrees=num_trees,
    )
    trees_metadata = [
        (tree_id, build_metadata("DecisionTreeClassificationModel", {}), 1.0)
        for tree_id in range(num_trees)
    ]
    create_local_df(spark, [(forest_metadata,)], {"value": "string"}).coalesce(
        1
    ).write.text(f"{model_dir}/metadata")
    for name, rows, columns in [
        (
            "treesMetadata",
            trees_metadata,
            {"treeID": "int", "metadata": "string", "weights": "double"},
        ),
        ("data", nodes, {"treeID": "int", "nodeData": _MLLIB_NODE_SCHEMA}),
    ]:
        create_local_df(spark, rows, columns).coalesce(1).write.parquet(
            f"{model_dir}/{name}"
        )
    return RandomForestClassificationModel.load(model_dir)


def train_random_forest(
    classifier: RandomForestClassifier,
    rows: DataFrame,
    numeric_thresholds: dict[str, list[float]],
    categories: Sequence[str],
    class_counts: ClassCounts,
) -> RandomForestClassificationModel:
    """Fit a forest with balanced class weights, using the classifier's tree count, max depth, max bins and seed.

    ``numeric_thresholds`` maps each numeric feature to the upper bounds of all its bins but the last. ``rows`` needs
    the gold ids, ``won``, those features without nulls, and a ``categories`` array. Model slots list numeric features
    first, then categories. Sampling hashes the ids and counts are integers, so partitioning doesn't affect the result.
    """
    spark = rows.sparkSession
    bins = classifier.getMaxBins()
    seed = classifier.getSeed()
    thresholds = list(numeric_thresholds.values())
    weights = [
        class_counts.total / 2 / n for n in (class_counts.lost, class_counts.won)
    ]
    category_inputs = [
        len(numeric_thresholds) + CATEGORICAL_INPUTS.index(name.partition("_")[0])
        for name in categories
    ]
    slot_to_input = np.array([*range(len(numeric_thresholds)), *category_inputs])
    num_features = len(slot_to_input)
    rng = np.random.default_rng(seed)
    trees = [[Node()] for _ in range(classifier.getNumTrees())]
    salts = rng.integers(2**63, size=len(trees)) | 1
    frontier = [tree[0] for tree in trees]
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(class_counts.total / ROWS_PER_TASK),
    )
    binned_df = _bin_features(rows, numeric_thresholds, categories, seed).repartition(
        num_partitions, "lot"
    )
    with cached(binned_df.mapInArrow(_serialize_batches, "block binary")) as blocks_df:
        for _ in range(classifier.getMaxDepth()):
            for node in frontier:
                node.candidates = rng.choice(
                    num_features, math.ceil(math.sqrt(num_features)), replace=False
                )
            count_labels = partial(
                _count_split_labels, trees, salts, slot_to_input, bins
            )
            counts_df = blocks_df.mapInArrow(
                partial(_apply_to_deserialized, count_labels),
                to_ddl(_SPLIT_COUNT_COLUMNS),
            )
            # Safe to collect: one row per node at this level.
            best_splits = sorted(_find_best_splits(counts_df, weights).collect())
            for node in frontier:
                node.candidates = None
            frontier = []
            for split in best_splits:
                tree, node = trees[split.tree], trees[split.tree][split.node]
                node.lost, node.won = split.all_lost, split.all_won
                if split.gain > 0:
                    node.slot, node.bin, node.gain, node.left = (
                        split.slot,
                        split.bin,
                        split.gain,
                        len(tree),
                    )
                    tree += [
                        Node(node.lost - split.lost, node.won - split.won),
                        Node(split.lost, split.won),
                    ]
                    frontier += [
                        child for child in tree[-2:] if child.lost and child.won
                    ]
            if not frontier:
                break
    nodes = [
        (tree_id, _to_mllib_node(node_id, node, thresholds, weights))
        for tree_id, tree in enumerate(trees)
        for node_id, node in enumerate(tree)
    ]
    return _to_mllib_model(spark, classifier, nodes, num_features)
