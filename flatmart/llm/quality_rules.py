"""An interpretable quality classifier built from a few weighted rules over text statistics.

As in RuleFit (Friedman and Popescu, 2008), every path in a forest of shallow trees is a candidate
rule, and a lasso logistic regression selects a sparse subset. The rules compile to a single Spark
expression, so scoring needs neither an MLlib model nor a shuffle.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from math import log
from operator import and_
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, count_if, exp, lit, xxhash64

from flatmart.functions.columns import column
from flatmart.llm.support.corpus import select_with_id, semi_join_keys, sanitize_text
from flatmart.llm.text_statistics import STATISTICS, text_statistics
from flatmart.runtime.scratch import materialize


class Condition(NamedTuple):
    """A predicate: `statistic > threshold` if `above`, otherwise `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log odds of high quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Return the probability of label 1 for a `text_statistics` struct."""
        terms = (
            weight * _evaluate_rule(rule, statistics)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))

    def to_json(self) -> str:
        """Serialize the model to JSON that round-trips exactly through `from_json`."""
        return json.dumps(
            {"intercept": self.intercept, "rules": list(self.weights.items())}
        )

    @classmethod
    def from_json(cls, text: str) -> "RuleEnsemble":
        payload = json.loads(text)
        weights = {
            tuple(map(Condition._make, rule)): weight
            for rule, weight in payload["rules"]
        }
        return cls(payload["intercept"], weights)

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.3f}", *lines])


@dataclass(frozen=True)
class RuleFitSettings:
    """`max_rows` caps the training sample, and a higher lasso `penalty` selects fewer rules."""

    max_rows: int = 20_000
    trees: int = 16
    depth: int = 3
    penalty: float = 0.001
    seed: int = 0


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleFitSettings = RuleFitSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
) -> RuleEnsemble:
    """Fit a binary classifier that predicts `labels` from document text alone.

    Training uses the `max_rows` labelled documents with the lowest id hashes, so the model does not
    depend on partitioning. Null ids, labels other than 0 and 1, and ids with conflicting labels are
    skipped. Rows are deduplicated by id, keeping the lexicographically greatest text; null text is
    treated as empty. Unless the sample contains both classes, the model has no rules and predicts
    the smoothed positive rate (0.5 for an empty sample). Other columns are ignored.
    """
    sample = _sample_labelled_docs(docs, labels, settings, id_col, text_col, label_col)
    n_rows, n_positive = sample.agg(count("*"), count_if(col("label") == 1)).first()
    baseline = RuleEnsemble(log((n_positive + 1) / (n_rows - n_positive + 1)), {})
    if n_positive in (0, n_rows):
        return baseline

    def assemble_features(columns: list[Column]) -> DataFrame:
        return sample.select("label", array_to_vector(array(columns)).alias("features"))

    statistics = col("statistics")
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=256,
        seed=settings.seed,
    ).fit(assemble_features([statistics[name] for name in STATISTICS]))
    # Tree nodes are exposed only through the JVM API.
    rules = sorted(
        {
            rule
            for tree in forest.trees
            for rule in _extract_rules(tree._call_java("rootNode"))
        }
    )
    if not rules:
        return baseline

    lasso = LogisticRegression(
        regParam=settings.penalty, elasticNetParam=1.0, standardization=False, tol=1e-5
    ).fit(assemble_features([_evaluate_rule(rule, statistics) for rule in rules]))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add the probability that each document is high quality, based on its full text.

    Null text is scored as empty, so scores are never null. All rows are preserved, including
    duplicates. An existing `output_col` is overwritten.
    """
    with_stats = docs.withColumn(output_col, text_statistics(sanitize_text(text_col)))
    return with_stats.withColumn(output_col, model.score(column(output_col)))


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """Filter to rows whose `score_quality` score is at least `min_score`, leaving them as is."""
    return docs.where(
        model.score(text_statistics(sanitize_text(text_col))) >= min_score
    )


def _sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    settings: RuleFitSettings,
    id_col: str,
    text_col: str,
    label_col: str,
) -> DataFrame:
    """Sample up to `max_rows` rows with `label` and `statistics`, sorted by id in one partition."""
    texts = select_with_id(docs, id_col, text=sanitize_text(text_col))
    sampled_labels = materialize(
        select_with_id(labels, id_col, label=column(label_col).try_cast("double"))
        .where(col("label").isin(0, 1))
        .groupBy("id")
        .agg(avg("label").alias("label"))
        .where(col("label").isin(0, 1))
        .join(texts.select("id").distinct(), "id")
        .orderBy(xxhash64(lit(settings.seed), "id"))
        .limit(settings.max_rows)
    )
    doc_stats = (
        semi_join_keys(texts, col("id"), sampled_labels.select("id"))
        .groupBy("id")
        .agg(F.max("text").alias("text"))
        .select("id", text_statistics(col("text")).alias("statistics"))
    )
    sorted_sample = (
        doc_stats.join(sampled_labels, "id").orderBy("id").limit(settings.max_rows)
    )
    return materialize(sorted_sample).coalesce(1)


def _extract_rules(node, rule: Rule = ()) -> Iterator[Rule]:
    """Yield a rule per descendant of `node`, keeping only the tightest bounds on each statistic."""
    if node.numDescendants() == 0:
        return
    split = node.split()
    name = STATISTICS[split.featureIndex()]
    threshold = split.threshold()
    for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
        inherited = (
            cond for cond in rule if (cond.statistic, cond.above) != (name, above)
        )
        child_rule = tuple(sorted([*inherited, Condition(name, above, threshold)]))
        yield child_rule
        yield from _extract_rules(child, child_rule)


def _evaluate_rule(rule: Rule, statistics: Column) -> Column:
    """Return an indicator column: 1 if all of the rule's conditions hold, otherwise 0."""
    predicates = (
        statistics[name] > threshold if above else statistics[name] <= threshold
        for name, above, threshold in rule
    )
    return reduce(and_, predicates).cast("double")
