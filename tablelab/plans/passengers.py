"""Passenger manifest jobs: validated load, profiling, cleaning, a survival decision tree, a
fixed-rule baseline and group survival rates.

Rows equal in passenger_id are copies, so every job first keeps one row per passenger.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions import lookup
from tablelab.operators.metrics import binary_metrics, confusion_cells, metrics_from_cells
from tablelab.operators.prepare import (
    encode_ordinal,
    fill_from,
    holdout_flag,
    impute_mean,
    impute_mode,
    mean_of,
    mode_row,
    ordinal_dictionary,
)
from tablelab.operators.profile import null_profile
from tablelab.operators.rows import drop_copies, first_failing_check, materialize
from tablelab.operators.trees import assembler, fit_decision_tree, leaf_table, predict_tree, tree_leaves
from tablelab.plans._io import write_and_read
from tablelab.session import run_dir
from tablelab.sources import read_table
from tablelab.sources.loads import append_new, passed

SEED = 42
TEST_FRACTION = 0.1
TREE_FEATURES = ["sex_code", "pclass", "fare", "parch", "sib_sp"]
# Text labels of the survival flag.
SURVIVED_LABELS = {0: "no", 1: "yes"}
MODEL_COLUMNS = ["passenger_id", "sex_code", "pclass", "fare", "parch", "sib_sp", "age", "embarked",
                 "survived", "survived_label"]


def distinct_passengers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``columns`` of one row per passenger_id (copies removed)."""
    return drop_copies(read_table(spark, data_dir, "passengers").select("passenger_id", *columns), "passenger_id")


#: What cleaning and the jobs after it read.
CLEANED_COLUMNS = ["survived", "sex", "pclass", "fare", "parch", "sib_sp", "age", "embarked"]


def passengers(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct passengers written once: the cleaning statistics, the dictionary and the rows
    they are applied to all read the same table."""
    return materialize(distinct_passengers(spark, data_dir, *(columns or CLEANED_COLUMNS)), "passengers")


# --- load -----------------------------------------------------------------------------------

def manifest_checks(df: DataFrame) -> DataFrame:
    """Distinct passengers with ``reason``, the first failing validation (null when valid)."""
    reason = first_failing_check([
        ("survived_not_0_or_1", F.col("survived").isin(0, 1)),
        ("pclass_not_1_to_3", F.col("pclass").isin(1, 2, 3)),
        ("age_out_of_range", F.col("age").isNull() | F.col("age").between(0, 120)),
        ("negative_fare", F.col("fare").isNull() | (F.col("fare") >= 0)),
    ])
    return drop_copies(df, "passenger_id").withColumn("reason", reason)


def load_manifest(raw: DataFrame, table_path: str) -> DataFrame:
    """Add passengers not yet in the table at ``table_path``; a ``reason`` keeps invalid ones apart."""
    return append_new(manifest_checks(raw), ["passenger_id"], table_path)


def passenger_manifest_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the manifest into a fresh passenger table and return the clean rows."""
    return passed(load_manifest(read_table(spark, data_dir, "passengers"), run_dir(spark, "passengers")))


# --- profiling and cleaning -----------------------------------------------------------------

def passenger_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing values of each column of the raw table (copies included)."""
    return null_profile(read_table(spark, data_dir, "passengers"))


def passenger_age_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the mean present age."""
    p = passengers(spark, data_dir, "age")
    return impute_mean(p, "age", flag="imputed").select("passenger_id", "age", "imputed")


def passenger_embarked_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ports filled with the commonest port as stored."""
    p = passengers(spark, data_dir, "embarked")
    return impute_mode(p, "embarked", flag="imputed").select("passenger_id", "embarked", "imputed")


def passenger_sex_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sex text as codes 0..k-1 in code-point order of the distinct stored values."""
    p = passengers(spark, data_dir, "sex")
    return encode_ordinal(p, "sex", "sex_code").select("passenger_id", "sex", "sex_code")


def survival_label_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The survival flag with its text label."""
    p = distinct_passengers(spark, data_dir, "survived")
    return p.select("passenger_id", "survived", lookup("survived", SURVIVED_LABELS).alias("survived_label"))


def clean_passengers(p: DataFrame) -> DataFrame:
    """Imputed age and port, encoded sex and labelled target; the stored sex is kept.

    The statistics (mean age, commonest port, sex dictionary) are each computed from the
    distinct passengers themselves, then applied in one pass.
    """
    out = encode_ordinal(p, "sex", "sex_code", ordinal_dictionary(p, "sex", "sex_code"))
    out = fill_from(out, "age", mean_of(p, "age"), "mean")
    out = fill_from(out, "embarked", mode_row(p, "embarked"), "mode")
    return out.withColumn("survived_label", lookup("survived", SURVIVED_LABELS))


def model_frame(p: DataFrame) -> DataFrame:
    return clean_passengers(p).select(*MODEL_COLUMNS)


def passenger_model_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned passenger model table."""
    return model_frame(passengers(spark, data_dir))


def passenger_holdout_split(spark: SparkSession, data_dir: str, seed: int = SEED,
                            fraction: float = TEST_FRACTION) -> DataFrame:
    """Each passenger's side of a seeded, repeatable train/test split."""
    p = distinct_passengers(spark, data_dir)
    return p.withColumn("in_test", holdout_flag("passenger_id", seed, fraction))


# --- survival tree --------------------------------------------------------------------------

def _split_frame(p: DataFrame, seed: int, fraction: float) -> DataFrame:
    frame = model_frame(p).na.drop(subset=TREE_FEATURES + ["survived"])
    return frame.withColumn("in_test", holdout_flag("passenger_id", seed, fraction))


def _fit(p: DataFrame, seed: int):
    frame = materialize(_split_frame(p, seed, TEST_FRACTION), "split_passengers")
    train = frame.filter(~F.col("in_test"))
    model = fit_decision_tree(train, TREE_FEATURES, "survived", "passenger_id", max_depth=3, impurity="entropy", seed=seed)
    return frame, train, model


def held_out_predictions(frame: DataFrame, model) -> DataFrame:
    test = frame.filter(F.col("in_test"))
    scored = predict_tree(model, test, TREE_FEATURES, out="predicted")
    return scored.select("passenger_id", F.col("survived").alias("actual"), "predicted")


def survival_tree(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Held-out passengers with actual and predicted survival from a depth-3 entropy tree."""
    frame, _, model = _fit(passengers(spark, data_dir), seed)
    return held_out_predictions(frame, model)


def save_survival_model(spark: SparkSession, data_dir: str, path: str, seed: int = SEED) -> None:
    """Fit the survival tree and save it at ``path``, a new folder, with all that scoring needs.

    It is one pipeline: sex codes, feature vector, tree.
    """
    p = passengers(spark, data_dir)
    _, _, model = _fit(p, seed)
    codes = [row.sex for row in ordinal_dictionary(p, "sex", "sex_code").orderBy("sex_code").collect()]
    encode = StringIndexerModel.from_labels(codes, "sex", "sex_code", handleInvalid="keep")
    PipelineModel([encode, assembler(TREE_FEATURES, "keep"), model]).write().save(path)


#: What scoring reads; whether someone survived is not among it.
SCORED_COLUMNS = ["passenger_id", "sex", "pclass", "fare", "parch", "sib_sp"]


def survival_scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """passenger_id, predicted (0 or 1) and survival_probability of each row, by a saved model.

    The probability is the share of survivors among the training passengers in the same leaf.  Both
    are null if a feature is missing or the sex text has no code.
    """
    known = F.col("sex_code") < len(model.stages[0].labels)
    for column in SCORED_COLUMNS[1:]:
        known &= F.col(column).isNotNull()
    share = F.get(vector_to_array("probability"), F.lit(1))
    return model.transform(rows.select(*SCORED_COLUMNS)).select(
        "passenger_id", F.when(known, F.col("prediction").cast("int")).alias("predicted"),
        F.when(known, share).alias("survival_probability"))


def survival_tree_rules(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """The fitted survival tree as leaf rules with class and training row counts."""
    _, train, model = _fit(passengers(spark, data_dir), seed)
    return leaf_table(train, tree_leaves(model, TREE_FEATURES))


def survival_classification_report(spark: SparkSession, data_dir: str, seed: int = SEED,
                                   out_dir: str | None = None) -> DataFrame:
    """Clean, split, train the tree, write the held-out predictions, and grade them."""
    out = out_dir or run_dir(spark, "survival_report")
    frame, _, model = _fit(passengers(spark, data_dir), seed)
    preds = write_and_read(held_out_predictions(frame, model), f"{out}/held_out_predictions")
    metrics = binary_metrics(preds, "actual", "predicted", positive=1, threshold=0.6)
    return write_and_read(metrics, f"{out}/metrics")


# --- fixed rule baseline ----------------------------------------------------------------------

def female_rule(sex_col: str = "sex"):
    """1 when the sex text, trimmed and lower-cased, is 'female'; else 0 (null too)."""
    text = F.lower(F.regexp_replace(F.col(sex_col), r"^\s+|\s+$", ""))
    return F.when(text == "female", 1).otherwise(0)


def _rule_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    p = distinct_passengers(spark, data_dir, "survived", "sex").filter(F.col("survived").isin(0, 1))
    return p.select(F.col("survived").alias("actual"), female_rule().alias("predicted"))


def sex_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells of the female-survives rule, class 1 positive."""
    cells = confusion_cells(_rule_rows(spark, data_dir), "actual", "predicted", positive=1)
    return cells.withColumnRenamed("n", "passengers")


def sex_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall, precision and F1 of the female-survives rule, coloured at 0.6."""
    cells = sex_rule_confusion(spark, data_dir)
    wide = cells.agg(*[F.sum(F.when(F.col("cell") == c.upper(), F.col("passengers"))).alias(c)
                       for c in ("tp", "fn", "fp", "tn")])
    return metrics_from_cells(wide, 0.6)


# --- group summaries --------------------------------------------------------------------------

GROUP_COLUMNS = ["sex", "pclass", "embarked", "parch", "sib_sp"]


def survival_rate_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survival rate per category of five columns, and the rates rescaled to sum to 100."""
    rows = clean_passengers(passengers(spark, data_dir)).filter(F.col("survived").isin(0, 1))
    pairs = rows.select("survived", F.inline(F.array(*[
        F.struct(F.lit(c).alias("group_column"), F.col(c).cast("string").alias("group_value"))
        for c in GROUP_COLUMNS])))
    rates = pairs.filter(F.col("group_value").isNotNull()).groupBy("group_column", "group_value").agg(
        F.count(F.lit(1)).alias("passengers"), (F.avg("survived") * 100).cast("double").alias("rate_pct"))
    total = F.sum("rate_pct").over(Window.partitionBy("group_column"))
    share = F.try_divide(F.col("rate_pct") * 100, F.when(total != 0, total))
    return rates.select("group_column", "group_value", F.col("passengers").cast("bigint"), "rate_pct",
                        share.alias("share_pct"))


def passenger_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age and fare of survivors and non-survivors."""
    frame = passenger_model_frame(spark, data_dir).filter(F.col("survived_label").isNotNull())
    stats = frame.groupBy("survived_label").agg(
        F.count(F.lit(1)).alias("n"), F.avg("age").alias("age"), F.avg("fare").alias("fare"))
    return stats.select("survived_label", F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col("n").cast("bigint").alias("passengers"),
                 F.col(m).cast("double").alias("mean")) for m in ("age", "fare")])))


MEASURE_COLUMNS = ["age", "fare"]


def passenger_measure_by_group(spark: SparkSession, data_dir: str, measure: str = "fare",
                               group: str = "pclass") -> DataFrame:
    """Mean of a chosen measure (age after imputation, or fare) per value of a chosen category
    (sex as stored, pclass, imputed embarked, parch or sib_sp); null categories are left out."""
    if measure not in MEASURE_COLUMNS:
        raise ValueError(f"unknown measure {measure!r}; choose one of {', '.join(MEASURE_COLUMNS)}")
    if group not in GROUP_COLUMNS:
        raise ValueError(f"unknown group {group!r}; choose one of {', '.join(GROUP_COLUMNS)}")
    rows = clean_passengers(passengers(spark, data_dir)).filter(F.col(group).isNotNull())
    stats = rows.groupBy(F.col(group).cast("string").alias("group_value")).agg(
        F.count(F.lit(1)).cast("bigint").alias("passengers"), F.avg(measure).cast("double").alias("mean"))
    return stats.select(F.lit(group).alias("group_column"), "group_value", F.lit(measure).alias("measure"),
                        "passengers", "mean")
