"""Keyed candle table and incremental pair-ratio refresh.

``CandleTable`` keeps the newest revision of every candle. A merge rewrites
only the UTC dates its revisions touch, into a new version folder; nothing is
changed in place. A version counts once Spark has marked it complete, so a run
that dies during a merge leaves the earlier versions in force.

``PairRatioRefresher`` is a ``foreachBatch`` function: after merging a batch it
recomputes the rolling ratios that the revised candles change and appends only
those, tagged with the batch id, to a ratio log. A revised candle changes the
trailing means of itself and the ``n - 1`` candles after it, and through the
as-of match the ratios that use one of these means.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import candles as C
from candlewick.operators import ratios as R
from candlewick.sinks import revision_log
from candlewick.sources.paths import complete_folders, delete_folder, has_data

TABLE_COLUMNS = ("product_id", "start_time", "end_time", "open", "low", "high", "close", "batch_id")
TABLE_SCHEMA = ("product_id string, start_time string, end_time string, open double, low double, high double, "
                "close double, batch_id bigint")


def candle_date() -> Column:
    return F.to_date(F.substring("start_time", 1, 10))


class CandleTable:
    """Newest candle revisions, keyed by ``(product_id, start_time)``.

    Laid out as ``version=<n>/candle_date=<day>``; a day's rows are those of its
    newest complete version.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.written: dict[int, set[dt.date]] = {}

    def versions(self) -> list[tuple[int, dt.date]]:
        """Every complete version and date, oldest version first."""
        found = complete_folders(self.spark, self.path, "version=*", "candle_date=*")
        return sorted((int(version.split("=")[1]), dt.date.fromisoformat(day.split("=")[1])) for version, day in found)

    def load(self, newest: dict[dt.date, int]) -> DataFrame:
        """The rows of the given version of each date; other dates are not read."""
        if not newest:
            return self.spark.createDataFrame([], TABLE_SCHEMA)
        folders = [f"{self.path}/version={version}/candle_date={day}" for day, version in sorted(newest.items())]
        return self.spark.read.schema(TABLE_SCHEMA).parquet(*folders)

    def read(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """The newest revision of every candle, of all dates or of a span of dates."""
        return self.load({day: version for version, day in self.versions()
                          if (first is None or day >= first) and (last is None or day <= last)} if has_data(self.spark, self.path) else {})

    def upsert(self, revisions: DataFrame, version: int | None = None) -> DataFrame:
        """Merge revisions (any number of batch ids); return the candles that are new or close at another price.

        A revision replaces a stored row only if its batch id is greater. A
        stream passes its micro-batch id as ``version``: a repeated batch then
        starts from the versions before it, finds the same changes and replaces
        its own earlier attempt.
        """
        stored = self.versions() if has_data(self.spark, self.path) else []
        newest = stored[-1][0] if stored else -1
        if version is None or version < newest:
            version = newest + 1
        before = {day: number for number, day in stored if number < version}
        self.delete_replaced(before)
        incoming = revisions.select(*TABLE_COLUMNS).persist()
        days = [row[0] for row in incoming.select(candle_date()).distinct().collect()]
        old = self.load({day: before[day] for day in days if day in before})
        if days:
            merged = C.latest_revision(old.unionByName(C.prices_as_double(incoming))).withColumn("candle_date", candle_date())
            (merged.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("candle_date")
             .parquet(f"{self.path}/version={version}"))
            self.written[version] = set(days)
        incoming.unpersist()
        keys = ["product_id", "start_time"]
        known = old.select(*keys, F.struct("close").alias("known"))
        return self.load(dict.fromkeys(days, version)).join(known, keys, "left").where(
            F.col("known").isNull() | ~F.col("close").eqNullSafe(F.col("known.close"))).drop("known")

    def delete_replaced(self, newest: dict[dt.date, int]) -> None:
        """Delete versions written by this object of which no date is in force any more."""
        for version, days in list(self.written.items()):
            if all(newest.get(day, -1) > version for day in days):
                delete_folder(self.spark, f"{self.path}/version={version}")
                del self.written[version]


def merge_sink(table: CandleTable):
    """``foreachBatch`` function merging each batch into ``table``."""
    def sink(df: DataFrame, batch_id: int) -> None:
        table.upsert(df, batch_id)
    return sink


def changed_spans(changed: DataFrame, roles: DataFrame) -> list:
    """Per pair with a changed candle: base, quote, and the first and last end time that changed."""
    return changed.join(roles, "product_id").groupBy("base", "quote").agg(F.min("end_ts").alias("lo"), F.max("end_ts").alias("hi")).collect()


def surrounding_candles(table: CandleTable, spans: list, n: int = 3) -> DataFrame:
    """The candles of all pairs in ``spans`` that their changed ratios can depend on.

    Reads the dates around the changed candles and widens them, on either side,
    until each product has ``n`` candles before and after the changes or no
    further date is stored. There is one span for each configured pair at most.
    """
    bounds: dict[str, tuple] = {}
    for span in spans:
        for product in (span.base, span.quote):
            lo, hi = bounds.get(product, (span.lo, span.hi))
            bounds[product] = min(lo, span.lo), max(hi, span.hi)
    wanted = table.spark.createDataFrame([(p, *b) for p, b in bounds.items()], "product_id string, lo timestamp, hi timestamp")
    days = [day for _, day in table.versions()]
    low, high = min(b[0] for b in bounds.values()).date(), max(b[1] for b in bounds.values()).date()
    back = ahead = dt.timedelta(days=1)
    while True:
        first, last = max(low - back, min(days)), min(high + ahead, max(days))
        near = C.with_candle_times(table.read(first, last)).join(F.broadcast(wanted), "product_id")
        held = {row.product_id: row for row in near.groupBy("product_id").agg(
            F.count_if(F.col("end_ts") < F.col("lo")).alias("before"), F.count_if(F.col("end_ts") > F.col("hi")).alias("after")).collect()}
        short_before = first > min(days) and any(p not in held or held[p].before < n for p in bounds)
        short_after = last < max(days) and any(p not in held or held[p].after < n for p in bounds)
        if not short_before and not short_after:
            return near.select("product_id", "end_ts", "close")
        back, ahead = back * (4 if short_before else 1), ahead * (4 if short_after else 1)


class PairRatioRefresher:
    """``foreachBatch`` function: merge candle revisions, append the ratios they change."""

    def __init__(self, table: CandleTable, pairs: DataFrame, ratio_log_path: str, n: int = 3):
        self.table = table
        self.roles = R.pair_roles(pairs)
        self.ratio_log_path = ratio_log_path
        self.n = n

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        changed = C.with_candle_times(self.table.upsert(df, batch_id)).select("product_id", "end_ts")
        spans = changed_spans(changed, self.roles)
        if not spans:
            return
        near = surrounding_candles(self.table, spans, self.n)
        marked = near.join(changed.withColumn("changed", F.lit(True)), ["product_id", "end_ts"], "left").withColumn(
            "changed", F.coalesce("changed", F.lit(False)))
        means = R.trailing_means(marked, self.n, "changed").where("has_mean")
        ratios = R.asof_pair_ratios(means, self.roles, "changed")
        revision_log.write_batch(ratios, self.ratio_log_path, batch_id)


def ratio_history_from_log(spark: SparkSession, ratio_log_path: str) -> DataFrame:
    """Per ``(base, quote, time)``, the newest logged ratio."""
    if not has_data(spark, ratio_log_path):
        return spark.createDataFrame([], "base string, quote string, product_id string, time string, ratio double")
    log = revision_log.read_log(spark, ratio_log_path)
    return revision_log.newest_per_key(log, ("base", "quote", "time"), ("product_id", "ratio")).select(
        *R.RATIO_COLUMNS)
