from pyspark.sql import functions as F

from tablelab.functions import lookup, text_prefix, threshold_status
from tablelab.operators.columns import array_to_columns, filter_any, null_indicator, replace_values, select_by_position
from tablelab.plans import sales
from tablelab.plans.sales_views import products_above_mean_sql


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0], "a", 0.59), (2, [4.0, 5.0, 6.0], None, 0.6)],
                               "id long, arr array<double>, s string, m double")
    assert select_by_position(df, 1, -1).columns == ["arr", "s"]
    out = array_to_columns(df, "arr", ["x", "y"], keep=["id"]).orderBy("id").collect()
    assert [(r.x, r.y) for r in out] == [(1.0, 2.0), (4.0, 5.0)]
    assert filter_any(df, [F.col("s") == "a", F.col("id") > 5]).count() == 1
    got = df.select(null_indicator("s").alias("n"), lookup("id", {1: "one"}).alias("l"),
                    replace_values("id", {1: "uno"}).alias("r"), threshold_status("m").alias("t"),
                    text_prefix(F.lit("0.6789"), 4).alias("p")).orderBy("n").collect()
    assert [tuple(r) for r in got] == [(0, "one", "uno", "red", "0.67"), (1, None, "2", "green", "0.67")]


def test_sql_views_match_dataframe_plan(spark, sf001):
    via_sql = sorted(tuple(r) for r in products_above_mean_sql(spark, sf001).collect())
    via_df = sorted(tuple(r)[:4] for r in sales.products_above_average(spark, sf001).collect())
    assert via_sql == via_df
    assert products_above_mean_sql(spark, sf001).count() == len(via_df)
