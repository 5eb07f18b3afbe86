"""The keyed candle table: newer batches win, replays change nothing."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import ratios as R
from candlewick.plans import dashboard
from candlewick.sinks.revision_log import read_log
from candlewick.streaming.ratios import CandleTable, PairRatioRefresher, ratio_history_from_log

SCHEMA = ("product_id string, start_time string, end_time string, open double, low double, high double, "
          "close double, batch_id bigint")


def rows(table):
    return sorted(tuple(r) for r in table.read().collect())


def test_upsert_replay_and_order(spark):
    table = CandleTable(spark, tempfile.mkdtemp(prefix="table-") + "/t")
    first = [("A", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 1.0, 2.0, 2.0, 1),
             ("A", "2024-01-02 00:00:00", "2024-01-02 00:01:00", 5.0, 5.0, 5.0, 5.0, 1)]
    second = [("A", "2024-01-01 00:00:00", "2024-01-01 00:01:00", 1.0, 0.5, 3.0, 3.0, 2)]
    table.upsert(spark.createDataFrame(first, SCHEMA))
    table.upsert(spark.createDataFrame(second, SCHEMA))
    after = rows(table)
    table.upsert(spark.createDataFrame(first, SCHEMA))      # an older batch replayed
    assert rows(table) == after
    table.upsert(spark.createDataFrame(second, SCHEMA))     # the newest batch replayed
    assert rows(table) == after
    assert [r[-1] for r in after] == [2, 1]


def test_dashboard_panels(spark, sf0001):
    panels = dashboard.dashboard_refresh(spark, sf0001).collect()
    by_panel = {}
    for r in panels:
        by_panel.setdefault(r.panel, []).append(r)
    assert set(by_panel) == {"candles", "ratios", "headlines"}
    assert max(r.rn for r in by_panel["candles"]) <= 36
    assert max(r.rn for r in by_panel["ratios"]) <= 36
    heads = by_panel["headlines"]
    assert len({r.series for r in heads}) == 1 and 1 <= len(heads) <= 10


def candle(product, minute, close, batch, day=1):
    start, end = (f"2024-01-{day:02d} 00:{m:02d}:00" for m in (minute, minute + 1))
    return (product, start, end, close, close, close, close, batch)


def test_a_merge_that_dies_leaves_the_table_as_it_was(spark, tmp_path):
    table = CandleTable(spark, f"{tmp_path}/t")
    table.upsert(spark.createDataFrame([candle("A", 0, 1.0, 1), candle("A", 0, 2.0, 1, day=2)], SCHEMA), 0)
    before = rows(table)
    revised = spark.createDataFrame([candle("A", 0, 9.0, 2)], SCHEMA)

    # Fails in the task that writes the merged rows, after other files of the version exist.
    broken = revised.withColumn("high", F.when(F.col("close") > 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("high")))
    (tmp_path / "t" / "version=1" / "candle_date=2024-01-01").mkdir(parents=True)
    with pytest.raises(Exception, match="stopped"):
        table.upsert(broken, 1)
    assert rows(CandleTable(spark, f"{tmp_path}/t")) == before

    table = CandleTable(spark, f"{tmp_path}/t")
    first = sorted(table.upsert(revised, 1).collect())
    assert [r.close for r in first] == [9.0]
    again = sorted(CandleTable(spark, f"{tmp_path}/t").upsert(revised, 1).collect())  # the batch is repeated after a restart
    assert again == first
    assert [r[6] for r in rows(table)] == [9.0, 2.0]


def test_replaced_versions_are_deleted_and_others_stay(spark, tmp_path):
    table = CandleTable(spark, f"{tmp_path}/t")
    for batch in range(4):
        table.upsert(spark.createDataFrame([candle("A", batch, float(batch), batch)], SCHEMA), batch)
    assert sorted(p.name for p in (tmp_path / "t").glob("version=*")) == ["version=2", "version=3"]
    assert [r[6] for r in rows(table)] == [0.0, 1.0, 2.0, 3.0]


def test_an_old_revision_appends_only_the_ratios_it_changes(spark, tmp_path):
    pairs = spark.createDataFrame([("A-X", "B-X"), ("B-X", "C-X")], "base string, quote string")
    refresh = PairRatioRefresher(CandleTable(spark, f"{tmp_path}/t"), pairs, f"{tmp_path}/log")
    history = [candle(p, m, 1.0 + m + k, 1, day) for k, p in enumerate(["A-X", "B-X", "C-X"]) for day in range(1, 12) for m in range(0, 40, k + 1)]
    refresh(spark.createDataFrame(history, SCHEMA), 0)
    whole = read_log(spark, f"{tmp_path}/log").count()

    def appended(batch, revision):
        refresh(spark.createDataFrame([revision], SCHEMA), batch)
        if not (tmp_path / "log" / f"batch_id={batch}").exists():
            return []
        return sorted((r.product_id, r.time[8:16]) for r in read_log(spark, f"{tmp_path}/log").where(F.col("batch_id") == batch).collect())

    # Base A: its own mean and the next two.
    assert appended(1, candle("A-X", 10, 50.0, 2, day=5)) == [("A-B", f"05 00:{m}") for m in (11, 12, 13)]
    # B has a candle every two minutes: as the quote of A it matters until its third next candle, as a base for three candles.
    assert appended(2, candle("B-X", 10, 50.0, 2, day=5)) == [*(("A-B", f"05 00:{m}") for m in range(11, 17)),
                                                              *(("B-C", f"05 00:{m}") for m in (11, 13, 15))]
    assert appended(3, (*candle("A-X", 10, 50.0, 3, day=5)[:5], 99.0, 50.0, 3)) == []  # only the high changed
    latest = C.with_candle_times(refresh.table.read())
    want = sorted(map(tuple, R.rolling_pair_ratio(latest, pairs).collect()))
    assert sorted(map(tuple, ratio_history_from_log(spark, f"{tmp_path}/log").collect())) == want
    assert len(want) == whole
