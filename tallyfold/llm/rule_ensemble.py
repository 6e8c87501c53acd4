"""A sparse rule ensemble (Friedman and Popescu, 2008) scored as a Spark column expression.

Every path from the root of a shallow tree is a conjunctive rule. Lasso logistic regression selects
a small subset of a forest's rules, giving an interpretable model that Spark can compile.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

from tallyfold.operators.execution import cached
from tallyfold.storage.folders import materialize

_BRANCH = re.compile(r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE)


class Condition(NamedTuple):
    """A predicate of the form ``statistic > threshold`` or ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Column) -> Column:
        """Evaluate the condition against a struct of statistics."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    return reduce(and_, (condition.holds(statistics) for condition in rule)).cast(
        "double"
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of label 1 as the intercept plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[Rule, float], ...] = ()

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1 as an expression over a struct of statistics."""
        terms = [
            weight * _evaluate_rule(rule, statistics) for rule, weight in self.rules
        ]
        terms.append(lit(self.intercept))
        while len(terms) > 1:
            # Sum pairwise to keep the expression tree shallow.
            terms = [reduce(add, terms[i : i + 2]) for i in range(0, len(terms), 2)]
        return 1 / (1 + exp(-terms[0]))

    def __str__(self) -> str:
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.rules
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


def extract_tree_rules(
    debug_string: str, feature_names: Sequence[str]
) -> Iterator[Rule]:
    """Yield the path to each node in an MLlib tree's debug string, without redundant conditions."""
    path: dict[int, Condition] = {}
    for indent, feature, op, threshold in _BRANCH.findall(debug_string):
        path = {depth: cond for depth, cond in path.items() if depth < len(indent)}
        path[len(indent)] = Condition(
            feature_names[int(feature)], op == ">", float(threshold)
        )
        tightest_bounds = {(cond.statistic, cond.above): cond for cond in path.values()}
        yield tuple(sorted(tightest_bounds.values()))


def fit_rule_ensemble(
    train_df: DataFrame,
    *,
    trees: int = 24,
    depth: int = 4,
    penalty: float = 0.003,
    seed: int = 7,
) -> RuleEnsemble:
    """Fit an ensemble on ``statistics`` (a struct of finite numbers) and ``label`` (0 or 1).

    With single-class input, the model always predicts that class. With empty input, it always
    predicts 1.
    """
    feature_names = train_df.schema["statistics"].dataType.names
    statistics = col("statistics")

    def vectorize(columns: list[Column]) -> DataFrame:
        return train_df.select(
            "label", array_to_vector(array(*columns)).alias("features")
        )

    with cached(train_df):
        classes = {row.label for row in train_df.select("label").distinct().collect()}
        if len(classes) < 2:
            return RuleEnsemble(-math.inf if classes == {0} else math.inf)
        forest = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, maxBins=128, minInfoGain=0.002, seed=seed
        ).fit(vectorize([statistics[name] for name in feature_names]))
        tree_rules = (
            extract_tree_rules(tree.toDebugString, feature_names)
            for tree in forest.trees
        )
        # If no tree splits, fall back to an always-true rule to fit an intercept-only model.
        rules = sorted(set().union(*tree_rules)) or [
            (Condition(feature_names[0], False, math.inf),)
        ]
        # Materialize to avoid shipping the code for all rules with every task of every iteration.
        features_df = materialize(
            vectorize([_evaluate_rule(rule, statistics) for rule in rules]), "rules"
        )
    estimator = LogisticRegression(
        regParam=penalty, elasticNetParam=1.0, maxIter=60, tol=1e-5
    )
    lasso = estimator.fit(features_df)
    selected_rules = [
        (rule, float(w)) for rule, w in zip(rules, lasso.coefficients.toArray()) if w
    ]
    return RuleEnsemble(
        lasso.intercept, tuple(sorted(selected_rules, key=lambda term: -abs(term[1])))
    )
