"""Train a fixed-size linear model with iterative parameter mixing (McDonald et al. 2010).

Each shard of the examples runs AdaGrad from the same weights, and Spark averages the updates. The
average is weighted by each shard's accumulated squared gradient per feature, so updates to rare
features are not diluted. Only the model state passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

_LEARNING_RATE = 0.3
# Initial value of each weight's squared-gradient accumulator. Prevents tiny early gradients from
# producing full-size steps.
_INITIAL_ACCUMULATOR = 0.05

# Iterates over a shard's rows in mini-batches. For each, yields unique weight indices, which vary
# between batches, and the log-likelihood gradients at those indices.
GradientFn = Callable[
    [np.ndarray, pa.Table, np.random.Generator], Iterator[tuple[np.ndarray, np.ndarray]]
]


def fit_by_parameter_mixing(
    examples: DataFrame,
    gradient_fn: GradientFn,
    weights: np.ndarray,
    n_shards: int,
    n_rounds: int = 2,
) -> np.ndarray:
    """Train for ``n_rounds`` and return the new weights, which are independent of row order."""
    sharded = examples.withColumn("order", xxhash64(*examples.columns))
    sharded = sharded.withColumn("shard", pmod("order", lit(n_shards)).cast("int"))
    shards = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    weights, squared_grads = weights.copy(), np.full_like(weights, _INITIAL_ACCUMULATOR)
    for seed in range(n_rounds):
        broadcast_state = examples.sparkSession.sparkContext.broadcast(
            (weights, squared_grads)
        )

        def compute_updates(shard: pa.Table) -> pa.Table:
            return _train_shard(
                *broadcast_state.value, shard.sort_by("order"), gradient_fn, seed
            )

        updates = shards.applyInArrow(
            compute_updates, "place long, change float, energy float"
        )
        mean_delta = F.sum(col("change") * col("energy")) / F.sum("energy")
        mixed_updates = (
            updates.groupBy("place").agg(mean_delta, F.sum("energy")).toArrow()
        )
        broadcast_state.destroy()
        indices, deltas, new_squared_grads = (
            column.to_numpy() for column in mixed_updates.columns
        )
        weights[indices] += deltas
        squared_grads[indices] += new_squared_grads
    return weights


def _train_shard(
    weights: np.ndarray,
    squared_grads: np.ndarray,
    shard: pa.Table,
    gradient_fn: GradientFn,
    seed: int,
) -> pa.Table:
    """Run AdaGrad on one shard and return its weight deltas and accumulated squared gradients."""
    local_weights = weights.copy()
    local_squared_grads = np.zeros_like(squared_grads)
    for idx, grads in gradient_fn(local_weights, shard, np.random.default_rng(seed)):
        local_squared_grads[idx] += grads**2
        local_weights[idx] += (
            _LEARNING_RATE
            * grads
            / np.sqrt(squared_grads[idx] + local_squared_grads[idx])
        )
    idx = np.flatnonzero(local_squared_grads)
    return pa.table(
        {
            "place": idx,
            "change": local_weights[idx] - weights[idx],
            "energy": local_squared_grads[idx],
        }
    )
