"""Decision-tree ensembles represented as a node table, the common format for storage, scoring and explanation.

A record goes left at a node if its slot value is below ``split_at``; a null follows ``missing_left``.
The ensemble's output is the sum of the leaf values that the record reaches, one per tree.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import count
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from callworthy.campaign import PROBABILITY
from callworthy.functions.barrier import optimization_barrier
from callworthy.functions.features import slot_sql
from callworthy.functions.literals import sql_double, sql_sum
from callworthy.functions.matrices import to_vector
from callworthy.models.slots import FeatureSlots
from callworthy.sources.tables import TABLE_SCHEMAS, to_ddl

# Cover is a weight in trained trees, whereas the stored champion uses a row count.
NODE_TYPES = TABLE_SCHEMAS["champion_trees"] | {"cover": "double"}
NODE_SCHEMA = to_ddl(NODE_TYPES)

# Above this node count, the overhead of compiling trees to SQL outweighs the speedup.
MAX_COMPILED_NODES = 4_000
# Compiled trees are summed in steps to keep each generated method below the JVM's JIT size limit.
NODES_PER_STEP = 300

LEAF = -1

# Traverse rows and trees in batches small enough for their values and nodes to fit in the CPU cache.
_ROWS_PER_BATCH = 2**11
_TRAVERSALS_PER_BATCH = 2**14
_STEPS_PER_LEAF_CHECK = 3


class TreeLevel(NamedTuple):
    """Nodes at one depth, as built by a learner. ``left`` indexes the next level; the right child is ``left + 1``."""

    tree: np.ndarray
    left: np.ndarray
    slot: np.ndarray
    split_at: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def of(
        cls, tree: np.ndarray, is_split: np.ndarray, *other_fields: np.ndarray
    ) -> Self:
        return cls(
            tree, np.where(is_split, 2 * np.cumsum(is_split) - 2, LEAF), *other_fields
        )

    def stop(self, is_leaf: np.ndarray) -> Self:
        return self._replace(left=np.where(is_leaf, LEAF, self.left))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """All nodes of all trees, in parallel arrays. ``slot`` indexes ``slots``; children index the arrays."""

    slots: Sequence[str]
    roots: np.ndarray
    slot: np.ndarray
    split_at: np.ndarray
    missing_left: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    is_compiled: bool = False

    @classmethod
    def from_levels(cls, slots: Sequence[str], levels: Sequence[TreeLevel]) -> Self:
        nodes = TreeLevel(*map(np.concatenate, zip(*levels, strict=True)))
        sizes = [len(level.tree) for level in levels]
        order = np.argsort(nodes.tree, kind="stable")
        left = np.argsort(order).take(
            nodes.left + np.repeat(np.cumsum(sizes), sizes), mode="clip"
        )
        left, right = np.where(nodes.left == LEAF, LEAF, [left, left + 1])[:, order]
        roots = np.unique(nodes.tree[order], return_index=True)[1]
        slot, split_at, value, cover = (column[order] for column in nodes[2:])
        return cls(
            slots,
            roots,
            slot,
            split_at,
            np.zeros(len(order), bool),
            left,
            right,
            value,
            cover,
        )

    @classmethod
    def from_table(cls, nodes_df: DataFrame) -> Self:
        table = nodes_df.select(*NODE_TYPES).toArrow()
        if not table.num_rows:
            raise ValueError("The tree model has no nodes.")
        table = table.sort_by([("tree_id", "ascending"), ("node_no", "ascending")])
        cols = {name: to_vector(table[name]) for name in NODE_TYPES if name != "slot"}
        slots = sorted(pc.unique(table["slot"].filter(~cols["is_leaf"])).to_pylist())

        node_numbers = np.unique(cols["node_no"])
        tree_offset = np.unique(cols["tree_id"], return_inverse=True)[1] * len(
            node_numbers
        )

        def to_key(node_no: np.ndarray) -> np.ndarray:
            return tree_offset + np.searchsorted(node_numbers, node_no)

        def get_child_indices(side: str) -> np.ndarray:
            return np.where(
                cols["is_leaf"],
                LEAF,
                np.searchsorted(to_key(cols["node_no"]), to_key(cols[side])),
            )

        return cls(
            slots=slots,
            roots=np.flatnonzero(cols["node_no"] == 0),
            slot=to_vector(
                pc.index_in(table["slot"], pa.array(slots, pa.string())).fill_null(0)
            ),
            split_at=cols["split_at"],
            missing_left=cols["missing_left"],
            left=get_child_indices("left_node"),
            right=get_child_indices("right_node"),
            value=cols["leaf_value"],
            cover=cols["cover"],
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the nodes in ``from_table`` format, broadcasting them to keep them out of the query plan."""
        nodes = spark.sparkContext.broadcast(self.to_arrow())
        return spark.range(0, 1, 1, 1).mapInArrow(
            lambda _: iter(nodes.value.to_batches(2**16)), NODE_SCHEMA
        )

    def to_arrow(self, first_tree_id: int = 0) -> pa.Table:
        node = np.arange(len(self.left))
        is_leaf = self.left == LEAF
        tree = np.searchsorted(self.roots, node, side="right") - 1
        root = self.roots[tree]
        columns = {
            "tree_id": first_tree_id + tree,
            "node_no": node - root,
            "is_leaf": is_leaf,
            "slot": pa.array([*self.slots, ""]).take(
                np.where(is_leaf, len(self.slots), self.slot)
            ),
            "split_at": np.where(is_leaf, 0.0, self.split_at),
            "missing_left": self.missing_left & ~is_leaf,
            "left_node": np.where(is_leaf, LEAF, self.left - root),
            "right_node": np.where(is_leaf, LEAF, self.right - root),
            "leaf_value": np.where(is_leaf, self.value, 0.0),
            "cover": self.cover.astype(float),
        }
        return pa.table(columns)

    def levels(self, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield node indices breadth-first from ``roots``, one array per level, with siblings adjacent."""
        level = roots
        while len(level):
            yield level
            internal_nodes = level[self.left[level] != LEAF]
            level = np.column_stack(
                [self.left[internal_nodes], self.right[internal_nodes]]
            ).ravel()

    def cut(self, n_trees: int, max_depth: int | None) -> Self:
        """Prune to the first ``n_trees`` and ``max_depth``, dropping unreachable nodes. Internal nodes need values."""
        levels = list(self.levels(self.roots[:n_trees]))[
            : None if max_depth is None else max_depth + 1
        ]
        is_split = self.left != LEAF
        is_split[levels[-1]] = False
        nodes = np.sort(np.concatenate(levels))
        fields = {
            name: getattr(self, name)[nodes]
            for name in ("slot", "split_at", "missing_left", "value", "cover")
        }
        left, right = np.where(
            is_split[nodes],
            np.searchsorted(nodes, [self.left[nodes], self.right[nodes]]),
            LEAF,
        )
        return replace(
            self,
            roots=np.searchsorted(nodes, levels[0]),
            left=left,
            right=right,
            **fields,
        )

    def over(self, slots: Sequence[str]) -> Self:
        """Return a copy reindexed against a superset of the current slots."""
        slot_index = {name: i for i, name in enumerate(slots)}
        return replace(
            self,
            slots=slots,
            slot=np.array([*map(slot_index.__getitem__, self.slots), 0])[self.slot],
        )

    def compiled(self) -> Self:
        """Return a copy that is evaluated in the JVM if the ensemble is small enough.

        This avoids a Python UDF during scoring but adds about a second of query planning.
        """
        return replace(self, is_compiled=len(self.left) <= MAX_COMPILED_NODES)

    def with_output(self, records: DataFrame, name: str) -> DataFrame:
        """Add the ensemble's output as a column to a batch or streaming DataFrame of model inputs."""
        if self.is_compiled:
            return self._with_compiled_output(records, name)

        reader, arrays = FeatureSlots(
            self.slots
        ), records.sparkSession.sparkContext.broadcast(vars(self))

        @arrow_udf("double")
        def evaluate_trees(values: pa.Array) -> pa.Array:
            return pa.array(
                TreeEnsemble(**arrays.value).outputs(
                    reader.matrices(reader.read(values))
                )
            )

        return records.withColumn(name, evaluate_trees(reader.values()))

    def output(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the ensemble's output for a matrix of slot values, one record per row."""
        return self.outputs([matrix])

    def outputs(self, matrices: Iterable[np.ndarray]) -> np.ndarray:
        """Compute ``output`` for several matrices and concatenate the results."""
        batches = (
            mat[i : i + _ROWS_PER_BATCH]
            for mat in matrices
            for i in range(0, len(mat), _ROWS_PER_BATCH)
        )
        return np.concatenate([np.zeros(0), *map(_TreeTraverser(self).output, batches)])

    def _with_compiled_output(self, records: DataFrame, name: str) -> DataFrame:
        # Replace nulls with -inf (left) or +inf (right) so that each split is a single comparison.
        slot_exprs = {
            f"_slot_{i}_{side}": f"coalesce({slot_sql(slot)}, {sql_double(fill_value)})"
            for i, slot in enumerate(self.slots)
            for side, fill_value in (("left", -np.inf), ("right", np.inf))
        }
        df = records.selectExpr(
            "*",
            f"0D AS {name}",
            *(f"{expr} AS {alias}" for alias, expr in slot_exprs.items()),
        )
        n_steps = min(len(self.roots), math.ceil(len(self.left) / NODES_PER_STEP))
        for roots in np.array_split(self.roots, n_steps):
            df = df.withColumn(
                name,
                optimization_barrier(
                    F.expr(sql_sum([name, *map(self._node_sql, roots)]))
                ),
            )
        return df.select(*records.columns, name)

    def _node_sql(self, node: int) -> str:
        if self.left[node] == LEAF:
            return sql_double(self.value[node])
        is_nullable = "=" not in self.slots[self.slot[node]]
        slot = f"_slot_{self.slot[node]}_{'left' if is_nullable and self.missing_left[node] else 'right'}"
        left = self._node_sql(self.left[node])
        right = self._node_sql(self.right[node])
        return f"IF({slot} < {sql_double(self.split_at[node])}, {left}, {right})"


class _TreeTraverser:
    """Vectorised tree traversal. Leaves point to themselves, so finished traversals only need periodic removal."""

    def __init__(self, trees: TreeEnsemble):
        self.trees = trees
        self.is_inner = trees.left != LEAF
        children = (
            np.where(self.is_inner, child, np.arange(len(child)))
            for child in (trees.right, trees.left)
        )
        self.successors = np.column_stack(list(children)).ravel()
        self.slot = trees.slot.astype(np.intp)

    def output(self, matrix: np.ndarray) -> np.ndarray:
        trees = self.trees
        total = np.zeros(len(matrix))
        has_nulls = np.isnan(matrix).any()
        by_slot = (
            np.ascontiguousarray(matrix.T)
            if matrix.size
            else np.zeros((1, len(matrix)))
        )
        for roots in np.array_split(
            trees.roots,
            math.ceil(len(trees.roots) * len(matrix) / _TRAVERSALS_PER_BATCH),
        ):
            for leaf_values in trees.value.take(
                self._leaves(roots, by_slot, has_nulls)
            ).reshape(len(roots), -1):
                total += leaf_values
        return total

    def _leaves(
        self, roots: np.ndarray, by_slot: np.ndarray, has_nulls: bool
    ) -> np.ndarray:
        """Return the index of the leaf each record reaches in each tree, ordered by tree and then by record."""
        n_rows = by_slot.shape[1]
        node = leaves = self._step(
            roots[:, None], by_slot[self.slot[roots]], has_nulls
        ).ravel()
        indices = None
        row = np.tile(np.arange(n_rows), len(roots))
        for depth in count(1):
            if depth % _STEPS_PER_LEAF_CHECK == 0 and 3 * np.count_nonzero(
                is_active := self.is_inner[node]
            ) < 2 * len(node):
                leaves[slice(None) if indices is None else indices] = node
                if not len(active := np.flatnonzero(is_active)):
                    return leaves
                node = node.take(active)
                row = row.take(active)
                indices = active if indices is None else indices.take(active)
            flat_index = self.slot.take(node, mode="wrap")
            flat_index *= n_rows
            flat_index += row
            node = self._step(node, by_slot.take(flat_index, mode="wrap"), has_nulls)

    def _step(self, node: np.ndarray, value: np.ndarray, has_nulls: bool) -> np.ndarray:
        goes_left = value < self.trees.split_at.take(node, mode="wrap")
        if has_nulls:
            goes_left |= np.isnan(value) & self.trees.missing_left.take(node)
        return self.successors.take(node + node + goes_left, mode="wrap")


@dataclass(frozen=True)
class TreeModel:
    """Base class for models that derive a probability from the sum of their tree outputs."""

    trees: TreeEnsemble

    @staticmethod
    def probability(output: Column) -> Column:
        raise NotImplementedError

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        return cls(TreeEnsemble.from_table(spark.read.parquet(f"{model_dir}/trees")))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        self.trees.to_table(spark).write.parquet(f"{model_dir}/trees")

    def score(
        self, inputs: DataFrame, key: str, output_col: str = PROBABILITY
    ) -> DataFrame:
        return self.trees.with_output(inputs, output_col).withColumn(
            output_col, self.probability(col(output_col))
        )
