import os

from tablelab.sources import SCHEMAS, read_csv_table, read_table
from tablelab.sources.jdbc import custom_schema
from tablelab.sources.loads import append_new, batches, open_table, write_batch


def test_declared_schemas_match_files(spark, tiny):
    for name, schema in SCHEMAS.items():
        stored = spark.read.parquet(os.path.join(tiny, f"{name}.parquet")).schema
        assert [(f.name, f.dataType) for f in stored.fields] == [(f.name, f.dataType) for f in schema.fields], name


def test_csv_round_trip(spark, tiny, tmp_path):
    df = read_table(spark, tiny, "students")
    folder = str(tmp_path / "students_csv")
    df.write.option("header", True).csv(folder)
    back = read_csv_table(spark, folder, "students")
    assert sorted(back.collect()) == sorted(df.collect())


def test_custom_schema_text():
    assert custom_schema(SCHEMAS["order_details"]) == (
        "order_detail_id BIGINT, order_id BIGINT, product_id BIGINT, quantity INT, recorded_at TIMESTAMP")


def test_loads_add_each_key_once(spark, tmp_path):
    """Also when a load is repeated, or overlaps with what a stopped one had written."""
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(i, i // 3 if i else None) for i in range(12)], "id long, day int")
    assert open_table(spark, path, rows.schema).count() == 0
    append_new(rows.filter("id < 5"), ["id"], path, span="day")
    append_new(rows.filter("id < 5"), ["id"], path, span="day")
    assert sorted(append_new(rows, ["id"], path, span="day").collect()) == sorted(rows.collect())
    assert append_new(rows.limit(0), ["id"], path).count() == 12


def test_replayed_batch_replaces_itself(spark, tmp_path):
    path = str(tmp_path / "t")
    for batch_id, size in ((0, 3), (1, 9), (1, 2)):
        write_batch(spark.range(size), batch_id, path)
    rows = batches(spark, path, spark.range(1).schema).collect()
    assert sorted((r.batch, r.id) for r in rows) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
