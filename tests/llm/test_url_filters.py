from datetime import datetime

from tablelab.llm.url_filters import filter_captures


def test_lists_at_fetch_time(spark):
    changes = spark.createDataFrame([
        ("Bad.example", "spam", datetime(2022, 1, 10), True), ("bad.example", "spam", datetime(2022, 4, 2), False),
        ("bad.example", "spam", datetime(2022, 4, 20), True), ("bad.example", "spam", datetime(2022, 4, 20), True),
        ("sub.bad.example", "adult", datetime(2022, 2, 1), True), (None, "spam", datetime(2022, 1, 1), True),
        ("tie.example", "spam", datetime(2022, 3, 1), True), ("tie.example", "spam", datetime(2022, 3, 1), False),
    ], "domain string, category string, dated timestamp, listed boolean")
    cases = [
        ("http://bad.example/a", datetime(2022, 1, 9, 23), []), ("http://bad.example/a", datetime(2022, 1, 10), ["spam"]),
        ("https://u@SUB.bad.example:80?x", datetime(2022, 3, 5), ["adult", "spam"]), ("//bad.example.", datetime(2022, 4, 1), ["spam"]),
        ("http://bad.example", datetime(2022, 4, 3), []), ("http://bad.example", datetime(2022, 4, 21), ["spam"]),
        ("http://bad.example", datetime(2030, 1, 1), ["spam"]), ("http://notbad.example", datetime(2022, 3, 1), []),
        ("http://tie.example", datetime(2022, 5, 1), []), ("no url", datetime(2022, 3, 1), []), (None, None, []),
    ]
    captures = spark.createDataFrame([(i, url, at, "x") for i, (url, at, _) in enumerate(cases)],
                                     "page_id long, url string, fetched_at timestamp, host string")
    rows = filter_captures(captures, changes).orderBy("page_id").collect()
    assert [(r.categories, r.allowed) for r in rows] == [(c, not c) for _, _, c in cases]
    assert filter_captures(captures, changes.limit(0)).filter("allowed").count() == len(cases)
