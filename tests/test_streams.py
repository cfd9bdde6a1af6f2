import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablelab.plans import passengers as P
from tablelab.plans import quotes, sales
from tablelab.sources import SCHEMAS, read_table
from tablelab.sources.loads import passed, quarantined
from tablelab.streaming.loaders import stream_order_lines, stream_product_revenue, stream_quotes, stream_survival_scores


def _split_files(src, folder, parts, seed=5):
    """Write the rows of ``src`` into ``parts`` files in shuffled order."""
    table = pq.read_table(src)
    import numpy as np
    order = np.random.default_rng(seed).permutation(table.num_rows)
    table = table.take(order)
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // parts)
    names = []
    for i in range(parts):
        name = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), name)
        names.append(name)
    return names


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_order_line_stream_equals_batch_load_and_resumes(spark, odd, tmp_path):
    src = str(tmp_path / "lines")
    files = _split_files(os.path.join(odd, "order_details.parquet"), src + "_all", 6)
    os.makedirs(src)
    for f in files[:3]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    products, headers = read_table(spark, odd, "products"), read_table(spark, odd, "order_headers")
    path = str(tmp_path / "table")
    stream_order_lines(spark, src, products, headers, path, max_files=1)
    for f in files[3:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    table = stream_order_lines(spark, src, products, headers, path, max_files=1)
    batch = sales.classify_lines(read_table(spark, odd, "order_details"), products, headers)
    assert _rows(passed(table)) == _rows(passed(batch))
    assert _rows(quarantined(table)) == _rows(quarantined(batch))


def test_lines_may_come_before_their_order(spark, odd, tmp_path):
    src, path = str(tmp_path / "lines"), str(tmp_path / "table")
    _split_files(os.path.join(odd, "order_details.parquet"), src, 2)
    products, headers = read_table(spark, odd, "products"), read_table(spark, odd, "order_headers")
    early = stream_order_lines(spark, src, products.filter("product_id % 2 = 0"), headers.limit(0), path)
    assert passed(early).count() == 0
    now = stream_order_lines(spark, src, products, headers, path)
    assert _rows(now) == _rows(sales.classify_lines(read_table(spark, odd, "order_details"), products, headers))


def test_product_revenue_stream_equals_batch(spark, odd, tmp_path):
    src = str(tmp_path / "lines")
    _split_files(os.path.join(odd, "order_details.parquet"), src, 5)
    table = stream_product_revenue(spark, src, read_table(spark, odd, "products"), str(tmp_path / "t"), max_files=1)
    assert _rows(table) == _rows(sales.product_revenue(spark, odd))


def test_quote_stream_equals_merge(spark, odd, tmp_path):
    src = str(tmp_path / "quotes")
    _split_files(os.path.join(odd, "daily_quotes.parquet"), src, 6)
    table = stream_quotes(spark, src, str(tmp_path / "t"), max_files=1)
    assert _rows(table) == _rows(quotes.daily_quote_merge(spark, odd))


def test_stream_queries_read_table_files(spark, odd):
    from tablelab.plans import streams
    assert _rows(streams.order_lines_stream_load(spark, odd)) == _rows(sales.order_lines_load(spark, odd))


def test_passengers_are_scored_by_the_saved_model(spark, sf001, odd, tmp_path):
    model, src, path = str(tmp_path / "model"), str(tmp_path / "arriving"), str(tmp_path / "scores")
    P.save_survival_model(spark, sf001, model)
    files = _split_files(os.path.join(sf001, "passengers.parquet"), src + "_all", 4)
    others = read_table(spark, odd, "passengers").withColumn("passenger_id", F.col("passenger_id") + 10**9)
    others.withColumn("sex", F.when(F.col("passenger_id") % 5 > 0, F.col("sex")).otherwise("unknown")).write.parquet(src)
    stream_survival_scores(spark, src, model, path)
    for f in [*files, files[0]]:
        os.link(f, os.path.join(src, f"{len(os.listdir(src))}-{os.path.basename(f)}"))
    rows = stream_survival_scores(spark, src, model, path, max_files=1).collect()
    by_id = {r.passenger_id: r for r in rows}
    assert len(by_id) == len(rows) and len({r.survival_probability for r in rows} - {None}) <= 8

    known = {r.sex for r in read_table(spark, sf001, "passengers").select("sex").distinct().collect()} - {None}
    for p in read_table(spark, sf001, "passengers").union(spark.read.schema(SCHEMAS["passengers"]).parquet(f"{src}/part-*")).collect():
        row = by_id[p.passenger_id]
        if p.sex not in known or None in (p.pclass, p.fare, p.parch, p.sib_sp):
            assert row.predicted is None and row.survival_probability is None
        else:
            assert row.predicted == (row.survival_probability > 0.5)
    held_out = P.survival_tree(spark, sf001).collect()
    assert held_out and all(by_id[r.passenger_id].predicted == r.predicted for r in held_out)
