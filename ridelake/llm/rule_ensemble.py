"""A sparse, interpretable classifier: weighted rules over numeric features (Friedman and Popescu, "RuleFit", 2008).

A random forest of shallow trees generates one candidate rule per root-to-node path. L1-regularised (lasso)
logistic regression then selects a small subset. The fitted model compiles to a native column expression.
"""

import json
import math
import operator
import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches a branch in a Spark tree's ``toDebugString`` output, where indentation encodes depth.
_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)
_COMPARISONS = {"<=": operator.le, ">": operator.gt}


class Condition(NamedTuple):
    feature: str
    comparison: str
    bound: float


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    rules: tuple[tuple[float, Rule], ...] = ()

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        n_trees: int = 30,
        max_depth: int = 3,
        penalty: float = 0.1,
    ) -> "RuleEnsemble":
        """Train on a materialized DataFrame with a ``features`` struct and a ``label`` of 0 or 1.

        ``penalty`` is the L1 regularisation strength, relative to the log loss summed over the examples. Unless
        both classes are present, the model has no rules and predicts the smoothed positive rate (0.5 for empty input).
        """
        n_rows, n_positive = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        prior = cls(math.log((n_positive + 0.5) / (n_rows - n_positive + 0.5)))
        if n_positive in (0, n_rows):
            return prior
        feature_names = examples.schema["features"].dataType.names
        forest = RandomForestClassifier(
            numTrees=n_trees, maxDepth=max_depth, maxBins=128, seed=0
        )
        forest_model = forest.fit(
            _assemble_features(
                examples, [F.col("features")[name] for name in feature_names]
            )
        )
        if not (
            candidates := _extract_rules(forest_model.toDebugString, feature_names)
        ):
            return prior
        # Disabling standardisation penalises low-support rules more heavily.
        lasso = LogisticRegression(
            elasticNetParam=1.0,
            regParam=penalty / n_rows,
            standardization=False,
            maxIter=60,
        )
        model = lasso.fit(
            _assemble_features(
                examples,
                [F.expr(_rule_to_sql(rule, "features.")) for rule in candidates],
            )
        )
        weights = model.coefficients.toArray().tolist()
        weighted_rules = [
            (weight, rule) for weight, rule in zip(weights, candidates) if weight
        ]
        return cls(
            model.intercept,
            tuple(sorted(weighted_rules, key=lambda entry: -abs(entry[0]))),
        )

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a column expression over the ``features`` struct."""
        terms = [
            F.when(_rule_to_column(rule, features), weight).otherwise(0.0)
            for weight, rule in self.rules
        ]
        return 1 / (1 + F.exp(-reduce(operator.add, terms, F.lit(self.intercept))))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        data = json.loads(text)
        rules = tuple(
            (weight, tuple(Condition(*condition) for condition in rule))
            for weight, rule in data["rules"]
        )
        return cls(data["intercept"], rules)

    def __str__(self) -> str:
        return "\n".join(
            [
                f"{self.intercept:+.3f}",
                *(
                    f"{weight:+.3f} if {_rule_to_sql(rule)}"
                    for weight, rule in self.rules
                ),
            ]
        )


def _assemble_features(examples: DataFrame, columns: Sequence[Column]) -> DataFrame:
    return examples.select(
        array_to_vector(F.array(*columns).cast("array<double>")).alias("features"),
        "label",
    )


def _extract_rules(debug_string: str, feature_names: Sequence[str]) -> list[Rule]:
    """Parse the distinct root-to-node rules from a forest's debug string, keeping each rule's tightest bounds."""
    rules, path = set(), {}
    for indentation, feature_index, comparison, bound in _BRANCH_PATTERN.findall(
        debug_string
    ):
        path = {
            depth: condition
            for depth, condition in path.items()
            if depth < len(indentation)
        }
        path[len(indentation)] = Condition(
            feature_names[int(feature_index)], comparison, float(bound)
        )
        tightest = {
            (condition.feature, condition.comparison): condition
            for condition in path.values()
        }
        rules.add(tuple(sorted(tightest.values())))
    return sorted(rules)


def _rule_to_column(rule: Rule, features: Column) -> Column:
    return reduce(
        operator.and_,
        [
            _COMPARISONS[comparison](features[name], bound)
            for name, comparison, bound in rule
        ],
    )


def _rule_to_sql(rule: Rule, qualifier: str = "") -> str:
    return " AND ".join(
        f"{qualifier}{name} {comparison} {bound!r}D" for name, comparison, bound in rule
    )
