from datetime import datetime

from graphweave.llm.url_filters import filter_captures


def day(n):
    return datetime(2025, 1, n)


def test_captures_are_judged_by_the_list_of_their_day(spark):
    entries = spark.createDataFrame([
        ("spam", "Bad.example.com", True, day(5)), ("spam", "bad.example.com", False, day(10)),
        ("spam", "bad.example.com", True, day(20)), ("spam", "bad.example.com", True, day(22)),
        ("adult", "example.org", True, day(1)), ("spam", "ok.example.net/buy/", True, day(2)),
        ("spam", None, True, day(1)), ("spam", "x.example", None, day(1)),
        ("spam", "both.example", True, day(3)), ("spam", "both.example", False, day(3)),
    ], "list string, entry string, listed boolean, at timestamp")
    cases = [("http://bad.example.com/a", 4, []), ("http://bad.example.com/a", 5, ["spam"]),
             ("HTTPS://u@BAD.example.com:80/?q", 9, ["spam"]), ("http://bad.example.com", 10, []),
             ("http://bad.example.com/a", 25, ["spam"]), ("http://notbad.example.com", 6, []),
             ("https://a.b.example.org/x", 3, ["adult"]), ("https://ok.example.net/buy?x=1#y", 3, ["spam"]),
             ("https://ok.example.net/buy/more", 3, []), ("http://both.example", 4, ["spam"]),
             ("http://x.example", 4, []), (None, 4, []), ("", 4, []), ("http://example.org", None, [])]
    captures = spark.createDataFrame(
        [(i, u, d and day(d), "x") for i, (u, d, _) in enumerate(cases * 2)],
        "page_id int, url string, fetched_at timestamp, entry string")
    rows = filter_captures(captures, entries).collect()
    assert len(rows) == 2 * len(cases)
    for r in rows:
        assert r["lists"] == cases[r["page_id"] % len(cases)][2], r
        assert r["blocked"] == bool(r["lists"])
    assert filter_captures(captures, entries.limit(0)).filter("blocked").count() == 0
    assert filter_captures(captures.limit(0), entries).count() == 0
