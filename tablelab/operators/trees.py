"""Tree models on MLlib: a decision tree with readable leaf rules.

The features are assembled into a vector from plain numeric columns, so every split is a
threshold on a number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import DecisionTreeClassificationModel, DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = "__features"
#: Training rows in a partition.
PARTITION_ROWS = 1_000_000


def assembler(features: Sequence[str], missing: str = "error") -> VectorAssembler:
    """Makes one vector column of the features; ``missing`` says what happens to rows that lack one."""
    return VectorAssembler(inputCols=list(features), outputCol=FEATURES, handleInvalid=missing)


def assemble(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as one vector column; rows with a null feature must be removed beforehand."""
    return assembler(features).transform(df)


def fit_decision_tree(train: DataFrame, features: Sequence[str], label: str, key: str, max_depth: int = 3,
                      impurity: str = "entropy", max_bins: int = 256, seed: int = 42
                      ) -> DecisionTreeClassificationModel:
    """Fit a tree; the same rows and seed give the same tree, however the rows are stored.

    On large inputs MLlib chooses thresholds from a sample that depends on where rows are, so
    they are first put in partitions, and in order, by their unique ``key``.
    """
    placed = train.repartition(1 + train.count() // PARTITION_ROWS, key).sortWithinPartitions(key)
    data = assemble(placed, features).withColumn("__label", F.col(label).cast("double"))
    tree = DecisionTreeClassifier(featuresCol=FEATURES, labelCol="__label", impurity=impurity,
                                  maxDepth=max_depth, maxBins=max_bins, seed=seed)
    return tree.fit(data)


def predict_tree(model: DecisionTreeClassificationModel, df: DataFrame, features: Sequence[str],
                 out: str = "predicted") -> DataFrame:
    scored = model.transform(assemble(df, features))
    return scored.withColumn(out, F.col("prediction").cast("int")).drop(
        FEATURES, "rawPrediction", "probability", "prediction")


@dataclass(frozen=True)
class Leaf:
    leaf_id: int
    conditions: tuple[str, ...]
    predicted: int

    @property
    def rule(self) -> str:
        return " and ".join(self.conditions) if self.conditions else "true"


_IF = re.compile(r"^(If|Else) \(feature (\d+) (<=|>) (\S+)\)$")
_PREDICT = re.compile(r"^Predict: (\S+)$")


def tree_leaves(model: DecisionTreeClassificationModel, features: Sequence[str]) -> list[Leaf]:
    """The leaves of a fitted tree, left to right, each with its root-to-leaf conditions.

    Read from the model's printed form, whose thresholds are written with full double
    precision, so the rules reproduce the model's own decisions.
    """
    stack: list[tuple[int, str]] = []
    leaves: list[Leaf] = []
    for raw in model.toDebugString.splitlines()[1:]:
        indent = len(raw) - len(raw.lstrip())
        line = raw.strip()
        if not line:
            continue
        while stack and stack[-1][0] >= indent:
            stack.pop()
        m = _IF.match(line)
        if m:
            name = features[int(m.group(2))]
            stack.append((indent, f"{name} {m.group(3)} {m.group(4)}"))
            continue
        m = _PREDICT.match(line)
        if m:
            leaves.append(Leaf(len(leaves), tuple(c for _, c in stack), int(float(m.group(1)))))
            continue
        raise ValueError(f"unexpected tree line: {line!r}")
    return leaves


def leaf_of(leaves: Sequence[Leaf]):
    """A column giving the id of the leaf whose rule a row satisfies."""
    expr = F.lit(None).cast("int")
    for leaf in reversed(list(leaves)):
        expr = F.when(F.expr(leaf.rule), F.lit(leaf.leaf_id)).otherwise(expr)
    return expr


def leaf_table(df_train: DataFrame, leaves: Sequence[Leaf]) -> DataFrame:
    """One row per leaf: id, rule, predicted class and the training rows reaching it."""
    spark = df_train.sparkSession
    rules = spark.createDataFrame([(lf.leaf_id, lf.rule, lf.predicted) for lf in leaves],
                                  "leaf_id int, rule string, predicted int")
    counts = df_train.select(leaf_of(leaves).alias("leaf_id")).groupBy("leaf_id").agg(
        F.count(F.lit(1)).alias("training_rows"))
    out = rules.join(counts, "leaf_id", "left")
    return out.select("leaf_id", "rule", "predicted",
                      F.coalesce("training_rows", F.lit(0)).cast("bigint").alias("training_rows"))
