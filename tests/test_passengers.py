import os

import pytest
from pyspark.sql import functions as F
from tablelab.operators.prepare import encode_ordinal, impute_mean, impute_mode
from tablelab.plans import passengers as P
from tablelab.plans import passengers_sql as S
from tablelab.sources.loads import passed, quarantined
from tests.oracle import assert_matches

CASES = [
    (P.passenger_manifest_load, S.PASSENGER_MANIFEST_LOAD_SQL),
    (P.passenger_null_profile, S.PASSENGER_NULL_PROFILE_SQL),
    (P.passenger_age_impute, S.PASSENGER_AGE_IMPUTE_SQL),
    (P.passenger_embarked_impute, S.PASSENGER_EMBARKED_IMPUTE_SQL),
    (P.passenger_sex_encode, S.PASSENGER_SEX_ENCODE_SQL),
    (P.survival_label_map, S.SURVIVAL_LABEL_MAP_SQL),
    (P.passenger_model_frame, S.PASSENGER_MODEL_FRAME_SQL),
    (P.passenger_holdout_split, S.PASSENGER_HOLDOUT_SPLIT_SQL),
    (P.sex_rule_confusion, S.SEX_RULE_CONFUSION_SQL),
    (P.sex_rule_metrics, S.SEX_RULE_METRICS_SQL),
    (P.survival_rate_by_group, S.SURVIVAL_RATE_BY_GROUP_SQL),
    (P.passenger_mean_by_group, S.PASSENGER_MEAN_BY_GROUP_SQL),
    (P.passenger_measure_by_group, S.PASSENGER_MEASURE_BY_GROUP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_tables(spark, data_root, job, sql):
    odd = os.path.join(data_root, "odd")
    assert_matches(job(spark, odd), sql, odd)


def test_small_cases(spark):
    df = spark.createDataFrame([(1, 1.0, "b"), (2, None, "a"), (3, 5.0, "b"), (4, None, "a"), (5, 7.0, None)],
                               "id long, x double, s string")
    got = {r.id: (r.x, r.f) for r in impute_mean(df.filter("id != 5"), "x", flag="f").collect()}
    assert got == {1: (1.0, False), 2: (3.0, True), 3: (5.0, False), 4: (3.0, True)}
    assert impute_mode(df, "s").filter("id = 5").first().s == "a"
    codes = spark.createDataFrame([(i, v) for i, v in enumerate("zazm")], "id long, s string")
    assert [r.c for r in encode_ordinal(codes, "s", "c").orderBy("id").collect()] == [2, 0, 2, 1]


def test_manifest_load_is_idempotent_and_complete(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    raw = spark.read.parquet(os.path.join(odd, "passengers.parquet"))
    path = str(tmp_path / "manifest")
    table = P.load_manifest(raw, path)
    clean = passed(table).collect()
    assert table.count() == raw.select("passenger_id").distinct().count()
    assert len({r.passenger_id for r in clean}) == len(clean) == table.count() - quarantined(table).count()
    assert sorted(P.load_manifest(raw, path).collect(), key=str) == sorted(table.collect(), key=str)


def test_survival_tree_laws(spark, sf001):
    preds = P.survival_tree(spark, sf001)
    rules = P.survival_tree_rules(spark, sf001)
    leaves = rules.collect()
    assert 1 <= len(leaves) <= 8
    assert all(r.rule == "true" or r.rule.count(" and ") <= 2 for r in leaves)
    n_test = preds.count()
    assert n_test >= 100
    acc = preds.filter(F.col("actual") == F.col("predicted")).count() / n_test
    assert acc > 0.6
    frame = P._split_frame(P.passengers(spark, sf001), P.SEED, P.TEST_FRACTION)
    train_n = frame.filter(~F.col("in_test")).count()
    assert sum(r.training_rows for r in leaves) == train_n
    # the rules reproduce the predictions on held-out rows
    rule_pred = F.lit(None).cast("int")
    for r in reversed(leaves):
        rule_pred = F.when(F.expr(r.rule), F.lit(r.predicted)).otherwise(rule_pred)
    test = frame.filter(F.col("in_test")).select("passenger_id", rule_pred.alias("by_rule"))
    joined = preds.join(test, "passenger_id")
    assert joined.filter(F.col("by_rule") != F.col("predicted")).count() == 0
    # same seed, same rows
    assert sorted(preds.collect()) == sorted(P.survival_tree(spark, sf001).collect())


def test_tree_recovers_planted_rule(spark):
    from tablelab.operators.trees import fit_decision_tree, tree_leaves
    rows = [(i, float(i % 10), float((i * 7) % 13), int(i % 10 >= 5)) for i in range(400)]
    df = spark.createDataFrame(rows, "id long, a double, b double, y int")
    model = fit_decision_tree(df, ["a", "b"], "y", "id", max_depth=3)
    leaves = tree_leaves(model, ["a", "b"])
    assert leaves[0].conditions[0].startswith("a <= 4.")


def test_classification_report(spark, sf001):
    out = P.survival_classification_report(spark, sf001).collect()
    assert {r.metric for r in out} == {"accuracy", "recall", "precision", "f1"}
    assert all(0 <= r.value <= 1 for r in out)
    acc = [r for r in out if r.metric == "accuracy"][0]
    assert acc.value > 0.6 and acc.status == "green"


def test_holdout_share_and_seed(spark, sf001):
    import math
    a = P.passenger_holdout_split(spark, sf001, seed=42)
    b = P.passenger_holdout_split(spark, sf001, seed=7)
    n = a.count()
    share = a.filter("in_test").count() / n
    assert abs(share - 0.1) <= 4 * math.sqrt(0.1 * 0.9 / n)
    joined = a.join(b.withColumnRenamed("in_test", "other"), "passenger_id")
    assert joined.filter("in_test != other").count() > 0
    shuffled = P.passenger_holdout_split(spark, sf001, seed=42).repartition(5)
    assert sorted(shuffled.collect()) == sorted(a.collect())


def test_exact_holdout_size(spark, data_root):
    import math
    from tablelab.operators.prepare import exact_holdout
    df = P.passengers(spark, os.path.join(data_root, "odd")).select("passenger_id")
    n = df.count()
    out = exact_holdout(df, "passenger_id", 42, 0.1)
    assert out.count() == n
    assert out.filter("in_test").count() == math.ceil(0.1 * n)
    again = exact_holdout(df.repartition(3), "passenger_id", 42, 0.1).filter("in_test")
    assert sorted(again.collect()) == sorted(out.filter("in_test").collect())


def test_tree_does_not_depend_on_how_rows_are_stored(spark):
    """Above 65,536 rows, thresholds are chosen from a sample of the rows."""
    from tablelab.operators.trees import fit_decision_tree, tree_leaves

    rows = spark.range(100_000).select("id", (F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1000).alias("a"))
    rows = rows.withColumn("y", ((F.col("a") > 488.7) != (F.col("id") % 10 == 0)).cast("int"))
    stored = [rows.repartitionByRange(3, F.col("id")), rows.repartitionByRange(5, F.col("id").desc()).sortWithinPartitions(F.desc("id"))]
    rules = [[leaf.rule for leaf in tree_leaves(fit_decision_tree(df, ["a"], "y", "id"), ["a"])] for df in stored]
    assert rules[0] == rules[1] and len(rules[0]) > 1
