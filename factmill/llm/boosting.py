"""Gradient-boosted decision trees that are fitted on the executors and applied as SQL.

As one expression, the trees run inside generated code on plain columns. Scoring a row then needs
neither a feature vector nor a call into a model object.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, exp, expr

# Every level of every tree is a pass over the rows, so smaller tasks would be mostly overhead.
_TASK_ROWS = 100_000


@dataclass(frozen=True)
class BoostingSettings:
    n_trees: int = 30
    depth: int = 4
    learning_rate: float = 0.3
    # Splits are sought at this many quantiles of each feature.
    bins: int = 64


@dataclass(frozen=True)
class BoostedTrees:
    """Trees as the SQL of their sum, which is the ``log_odds`` of the positive class."""

    log_odds: str

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        features: Sequence[str],
        label: str,
        settings: BoostingSettings = BoostingSettings(),
    ) -> BoostedTrees:
        """Boost the logistic loss of a boolean ``label`` on numeric ``features`` (Friedman 2001).

        Rows with a null are ignored. Without both classes there are no trees, and every row gets
        the odds of the classes with one imagined example of each.
        """
        examples = rows.select(*features, col(label).cast("double")).dropna()
        n_rows, n_positive = examples.agg(count("*"), count_if(col(label) > 0)).first()
        if n_positive in (0, n_rows):
            return cls(f"{math.log((n_positive + 1) / (n_rows - n_positive + 1))!r}D")

        # Quantiles come from a seeded sample, which in sorted rows does not follow their arrival.
        n_tasks = 1 + n_rows // _TASK_ROWS
        examples = examples.coalesce(n_tasks).sortWithinPartitions(*features, label)
        assembler = VectorAssembler(inputCols=list(features))
        model = GBTClassifier(
            featuresCol=assembler.getOutputCol(),
            labelCol=label,
            maxIter=settings.n_trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            maxBins=settings.bins,
            seed=0,
        ).fit(assembler.transform(examples))
        # MLlib's margin is half the log-odds.
        trees = (
            f"{2 * weight!r}D * {_subtree_to_sql(tree._java_obj.rootNode(), features)}"
            for tree, weight in zip(model.trees, model.treeWeights)
        )
        return cls(" + ".join(trees))

    def probability(self) -> Column:
        """The chance of the positive class, from columns named like the features."""
        return 1 / (1 + exp(-expr(self.log_odds)))


def _subtree_to_sql(node: JavaObject, features: Sequence[str]) -> str:
    """The SQL of one of MLlib's tree nodes and of all below it."""
    if node.getClass().getSimpleName() == "LeafNode":
        return f"({node.prediction()!r}D)"
    split = node.split()
    low = _subtree_to_sql(node.leftChild(), features)
    high = _subtree_to_sql(node.rightChild(), features)
    return f"IF(`{features[split.featureIndex()]}` <= {split.threshold()!r}D, {low}, {high})"
