import datetime as dt

from supportlens.llm.revisits import resolve_revisits


def test_latest_earlier_response(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [
        ("r1", "http://www.A.com:80/x/?b=2&a=1#top", day(1), 200, {"ETag": '"1"', "Content-Type": "text/html", "Date": "d1"}),
        ("v1", "https://a.com/x?a=1&b=2", day(2), 304, {"etag": 'W/"1"', "date": "d2", "Content-Type": "none"}),
        ("r2", "http://a.com/x?a=1&b=2", day(3), 200, {"Last-Modified": "m3"}),
        ("v2", "http://a.com/x?a=1&b=2", day(3), 304, {"ETag": '"1"'}),
        ("v3", "http://a.com/x?a=1&b=2", day(4), 304, {"Last-Modified": "m2"}),
        ("v4", "http://a.com/x?a=1&b=2", day(5), 304, None),
        ("v5", "http://b.com", day(5), 304, {}),
        ("v5", "http://b.com", day(5), 304, {}),
        ("e1", "http://b.com", day(1), 500, {}),
        ("n1", None, day(1), 304, {}),
        (None, "http://b.com", day(1), 200, {}),
    ]
    kind = "record_id string, url string, fetched_at timestamp, status int, headers map<string,string>"
    found = sorted(resolve_revisits(spark.createDataFrame(rows, kind)).collect(), key=lambda r: r["record_id"])
    assert [(r["record_id"], r["resolution"], r["response_id"]) for r in found] == [
        ("v1", "matched", "r1"), ("v2", "matched", "r1"), ("v3", "changed", None), ("v4", "unchecked", "r2"),
        ("v5", "missing", None), ("v5", "missing", None),
    ]
    assert found[0]["headers"] == {"etag": 'W/"1"', "date": "d2", "content-type": "text/html"}
    assert resolve_revisits(spark.createDataFrame([], kind)).count() == 0


def test_one_page_with_many_records(spark):
    """Responses and revisits in turn, over several ranges."""
    kind = "record_id string, url string, fetched_at timestamp, status int, headers map<string,string>"
    start = dt.datetime(2024, 1, 1)
    rows = [(f"{i:05}", "http://a.com/", start + dt.timedelta(hours=i), 200 if i % 50 == 0 else 304, {}) for i in range(2000)]
    for r in resolve_revisits(spark.createDataFrame(rows, kind).repartition(7)).collect():
        assert r["response_id"] == f"{int(r['record_id']) // 50 * 50:05}"
