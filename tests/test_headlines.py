"""Headline rows from saved responses, including broken bodies."""

from __future__ import annotations

import datetime as dt
import json

from candlewick.operators import headlines as H


def response(n_articles):
    # Made-up articles for the test.
    arts = [{"source": {"id": None, "name": "Desk"}, "author": None, "title": f" t{i} é ",
             "description": "d", "url": f"https://example.test/{i}", "urlToImage": None,
             "publishedAt": "2024-01-02T03:04:05Z", "content": "c"} for i in range(n_articles)]
    return json.dumps({"status": "ok", "totalResults": n_articles, "articles": arts})


def test_first_ten_in_service_order(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, t, 200, response(12)), (2, t, 200, response(3)), (3, t, 200, response(0)),
            (4, t, 429, json.dumps({"status": "error", "code": "rateLimited"})),
            (5, t, 502, None), (6, t, 200, response(2)[:40]),
            (7, t, 200, response(2) + " x"), (8, t, 200, response(2).replace('"ok"', '"error"'))]
    df = spark.createDataFrame(rows, "response_id bigint, fetched_at timestamp, http_status int, body string")
    top = H.top_headlines(df).collect()
    counts = {}
    for r in top:
        counts[r.response_id] = counts.get(r.response_id, 0) + 1
    assert counts == {1: 10, 2: 3}
    first = sorted((r for r in top if r.response_id == 1), key=lambda r: r.pos)
    assert [r.pos for r in first] == list(range(10))
    assert first[0].title == " t0 é " and first[9].url == "https://example.test/9"
    scan = H.headline_rows(df).collect()
    assert len(scan) == 15
    assert scan[0].published_at == dt.datetime(2024, 1, 2, 3, 4, 5)


def test_only_error_replies_are_left_out_and_times_need_a_date(spark):
    t = dt.datetime(2024, 1, 1)
    plain = json.loads(response(2))
    plain.pop("status")
    plain["articles"][0]["publishedAt"] = "12:00"
    df = spark.createDataFrame([(1, t, 200, json.dumps(plain)), (2, t, 200, json.dumps(plain) + "] [" + json.dumps(plain))],
                               "response_id bigint, fetched_at timestamp, http_status int, body string")
    scan = sorted((r.response_id, r.pos, r.published_at) for r in H.headline_rows(df).collect())
    assert scan == [(1, 0, None), (1, 1, dt.datetime(2024, 1, 2, 3, 4, 5))]
    assert H.top_headlines(df).count() == 2
