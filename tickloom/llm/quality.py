"""An interpretable text quality classifier based on a sparse rule ensemble (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics, and the path to each node becomes a rule.
Lasso logistic regression selects and weights a small subset of these rules. The resulting model is a
weighted sum of conditions, which Spark compiles like any other column expression.
"""

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, gt, le
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.llm import statistics
from tickloom.sources.scratch import materialize, scratch_scope

# The lasso solver has converged when every weight changes by less than this in one iteration.
TOLERANCE = 1e-5

_COMPARISONS = {"<=": le, ">": gt}
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of good quality as the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, documents: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace the column ``name`` with the probability that each row's ``text`` is of good quality.

        Null and empty texts are scored by the same rules, with all statistics set to 0. A long text is
        processed in one piece, using tens of times its size in memory.
        """
        terms = (
            F.when(F.expr(_rule_to_sql(rule, f"`{name}`.")), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        log_odds = reduce(add, terms, F.lit(self.intercept))
        return documents.withColumn(name, statistics.text_statistics()).withColumn(
            name, 1 / (1 + F.exp(-log_odds))
        )

    def describe(self) -> str:
        """Format the rules as text, sorted by descending absolute weight."""
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return "\n".join(
            [
                f"{self.intercept:+.3f} always",
                *(f"{weight:+.3f} {_rule_to_sql(rule)}" for rule, weight in ranked),
            ]
        )


def fit(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_rows: int = 10_000,
    trees: int = 24,
    depth: int = 3,
    penalty: float = 0.0005,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a model that predicts ``labels.quality`` (0 or 1) from the ``text`` of up to ``sample_rows`` labelled documents.

    ``doc_id`` is both the join key and the sampling key. Null and other label values are ignored, and a
    document with both labels counts as an example of each. A higher ``penalty`` selects fewer rules.
    If either class is missing, the model predicts the smoothed positive rate, which is 0.5 with no examples.
    """
    with scratch_scope():
        sample = _sample_training_rows(documents, labels, sample_rows, seed)
        examples = sample.toPandas()
        num_positive = examples["label"].sum()
        num_negative = (1 - examples["label"]).sum()
        rules = (
            _generate_rules(sample, trees, depth, seed)
            if num_positive and num_negative
            else []
        )
    if not rules:
        return RuleEnsemble(math.log((num_positive + 1) / (num_negative + 1)), {})
    # Deduplicate rules that split the sample identically, keeping the shortest.
    rule_matches = np.array([_evaluate_rule(rule, examples) for rule in rules])
    unique_indices = np.sort(
        np.unique(
            np.packbits(rule_matches ^ rule_matches[:, :1], axis=1),
            axis=0,
            return_index=True,
        )[1]
    )
    intercept, weights = fit_lasso_logistic(
        rule_matches[unique_indices].T, examples["label"].to_numpy(), penalty
    )
    return RuleEnsemble(
        intercept,
        {
            rules[index]: float(weight)
            for index, weight in zip(unique_indices, weights, strict=True)
            if weight
        },
    )


def fit_lasso_logistic(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the mean log loss plus ``penalty`` times the weights' L1 norm.

    Uses accelerated proximal gradient descent (FISTA; Beck and Teboulle, 2009). It runs on the driver
    because each of its thousands of iterations over a few distinct rows would otherwise be a Spark job.
    """
    rows, counts = np.unique(
        np.column_stack([labels, features]).astype(np.uint8), axis=0, return_counts=True
    )
    labels = rows[:, 0]
    sample_weights = counts / counts.sum()
    means = features.mean(axis=0)
    design_matrix = np.column_stack([np.ones(len(rows)), rows[:, 1:] - means])
    step_size = (
        4 / np.linalg.eigvalsh(design_matrix.T * sample_weights @ design_matrix)[-1]
    )
    shrinkage = np.r_[0.0, np.full(len(means), penalty * step_size)]
    weights = np.zeros(len(shrinkage))
    lookahead = np.zeros(len(shrinkage))
    momentum_steps = 0
    while True:
        updated = (
            lookahead
            - step_size
            * (
                sample_weights
                * (0.5 + np.tanh(design_matrix @ lookahead / 2) / 2 - labels)
            )
            @ design_matrix
        )
        updated = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        if np.abs(updated - lookahead).max() < TOLERANCE:
            return float(updated[0] - updated[1:] @ means), updated[1:]
        # Adaptive restart: reset the momentum whenever it opposes the descent direction.
        momentum_steps = (
            0 if (lookahead - updated) @ (updated - weights) > 0 else momentum_steps + 1
        )
        weights, lookahead = updated, updated + momentum_steps / (
            momentum_steps + 3
        ) * (updated - weights)


def _sample_training_rows(
    documents: DataFrame, labels: DataFrame, sample_rows: int, seed: int
) -> DataFrame:
    """Return the sample's ``label`` and text statistics in a single sorted partition, so that fits are reproducible."""
    valid_labels = labels.where(F.col("quality").isin(0, 1)).select(
        "doc_id", F.col("quality").cast("double").alias("label")
    )
    valid_labels = valid_labels.distinct().join(
        documents.select("doc_id"), "doc_id", "semi"
    )
    sampled_labels = valid_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "label"
    ).limit(sample_rows)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    with_statistics = texts.select(
        "doc_id", "label", statistics.text_statistics().alias("statistics")
    ).distinct()
    ordered = with_statistics.orderBy("doc_id", "label", "statistics").limit(
        sample_rows
    )
    return materialize(ordered.select("label", "statistics.*")).coalesce(1)


def _generate_rules(
    sample: DataFrame, num_trees: int, max_depth: int, seed: int
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=128,
        minInstancesPerNode=2,
        seed=seed,
    )
    model = forest.fit(
        sample.select(
            "label",
            array_to_vector(F.array(*statistics.STATISTIC_NAMES)).alias("features"),
        )
    )
    return sorted(
        set(parse_tree_rules(model.toDebugString)), key=lambda rule: (len(rule), rule)
    )


def parse_tree_rules(debug_string: str) -> Iterator[Rule]:
    """Yield the rule for each non-root node in an MLlib tree model's ``toDebugString`` output."""
    path: list[tuple[int, Condition]] = []
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = [node for node in path if node[0] < len(indent)]
        path.append(
            (
                len(indent),
                Condition(
                    statistics.STATISTIC_NAMES[int(feature)],
                    comparison,
                    float(threshold),
                ),
            )
        )
        # Keep only the deepest split per statistic and direction, since it is the tightest bound.
        yield tuple(
            sorted({condition[:2]: condition for _, condition in path}.values())
        )


def _rule_to_sql(rule: Rule, prefix: str = "") -> str:
    return " AND ".join(
        f"{prefix}{name} {comparison} {threshold!r}D"
        for name, comparison, threshold in rule
    )


def _evaluate_rule(rule: Rule, examples: pd.DataFrame) -> np.ndarray:
    return np.all(
        [
            _COMPARISONS[comparison](examples[name], threshold)
            for name, comparison, threshold in rule
        ],
        axis=0,
    )
