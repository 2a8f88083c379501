"""Strategy datasets built from a data folder: bar slices, features, scalers, sequences, scores.

Strategy settings (lookback, minimum bars, window length) live in ``STRATEGIES`` so
that each job reads as a chain of operators over the clean bars.
"""

from __future__ import annotations

from copy import copy
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import dataset as ds
from tickwise.operators import features as fx
from tickwise.operators import scoring as sc
from tickwise.operators.market import market_regime, market_returns
from tickwise.session import fresh_folder
from tickwise.plans import publish
from tickwise.sources import bars as src
from tickwise.sources import feeds
from tickwise.sources.indices import INDEX_CLOSES_SQL, index_closes, index_lookback


@dataclass(frozen=True)
class Strategy:
    version: str
    months: int | None
    min_bars: int
    min_rows: int
    window: int


STRATEGIES = {
    "v1": Strategy("v1", 36, 50, 16, 15),
    "v2": Strategy("v2", 12, 100, 16, 15),
    "v3": Strategy("v3", 24, 60, 50, 10),
}


class Folder:
    """The raw tables of one data folder and the clean tables derived from them.

    ``cutoff`` restricts the feeds to what was known at an instant (bars landed and
    index closes fetched by then); ``universe`` (``ticker, symbol`` rows) restricts the
    bars to the listed tickers and their local-vendor codes. With ``bars_path`` the
    bars come from a stored bars table (as the streaming merge keeps it) instead of
    the raw feed; it holds few rows per bar, sorted by date, so a lookback skips the
    others' row groups. ``with_index=False`` leaves out all index data.
    """

    def __init__(self, spark: SparkSession, root: str, as_of=src.DEFAULT_AS_OF, cutoff=None,
                 universe: DataFrame | None = None, bars_path: str | None = None, with_index: bool = True):
        if bars_path is not None and cutoff is not None:
            raise ValueError("a stored bars table holds current bars only; use the feed for a cutoff")
        self.spark, self.root, self.as_of = spark, root, as_of
        self.cutoff, self.universe, self.bars_path = cutoff, universe, bars_path
        self.with_index = with_index
        self._reduced = None
        self._rows = None
        self._bars = None
        self._closes = None

    def reduced(self) -> Folder:
        """This folder with its feed reduced to clean bars once and stored, for jobs that cut several windows."""
        if self.bars_path or self._reduced is not None:
            return self
        path, bars = fresh_folder(self.spark, "clean-bars"), src.clean_bars(self.feed())
        bars.sortWithinPartitions("date").write.parquet(path)
        folder = copy(self)
        folder._bars = folder._reduced = self.spark.read.schema(bars.schema).parquet(path)
        folder._rows = None
        return folder

    def feed(self) -> DataFrame:
        feed = feeds.bar_feed(self.spark, self.root)
        if self.cutoff is not None:
            feed = feed.where(F.col("landed_at") <= F.lit(self.cutoff).cast("timestamp"))
        if self.universe is not None:
            feed = feed.join(self._listed(), "symbol", "left_semi")
        return feed

    def _listed(self) -> DataFrame:
        """The run's tickers and codes."""
        return self.universe.selectExpr("ticker AS symbol").unionByName(
            self.universe.selectExpr("symbol")).distinct()

    def _stored(self) -> DataFrame:
        if self._reduced is not None:
            return self._reduced
        bars = src.read_bars(self.spark, self.bars_path).select(*src.BAR_COLUMNS)
        if self.universe is not None:
            bars = bars.join(self._listed(), "symbol", "left_semi")
        return bars

    def table_rows(self) -> int:
        """Rows of the table that the bars are read from; its files' footers tell them."""
        if self._rows is None:
            if self._reduced is not None:
                table = self._reduced
            elif self.bars_path:
                table = self.spark.read.parquet(self.bars_path)
            else:
                table = feeds.bar_feed(self.spark, self.root)
            self._rows = table.count()
        return self._rows

    def bars(self) -> DataFrame:
        if self._bars is None:
            self._bars = self._stored() if self.bars_path else src.clean_bars(self.feed())
        return self._bars

    def window_bars(self, version: str) -> DataFrame:
        """Clean bars that can fall in the strategy's window."""
        s = STRATEGIES[version]
        if self.bars_path or self._reduced is not None:
            start = src.window_start(self.as_of, days=src.ROUTED_SPAN_DAYS) if version == "v2" \
                else src.window_start(self.as_of, months=s.months)
            return self._stored().where(f"date >= DATE'{start}' AND date <= DATE'{self.as_of}'")
        if version == "v2":
            return src.clean_bars(src.feed_window(self.feed(), self.as_of, days=src.ROUTED_SPAN_DAYS))
        return src.clean_bars(src.feed_window(self.feed(), self.as_of, months=s.months))

    def index_closes(self) -> DataFrame:
        if self._closes is None:
            feed = feeds.index_feed(self.spark, self.root)
            if self.cutoff is not None:
                feed = feed.where(F.col("fetched_at") <= F.lit(self.cutoff).cast("timestamp"))
            self._closes = index_closes(feed)
        return self._closes

    def has_index(self) -> bool:
        """Whether any index close is known in the return ensemble's window."""
        return self.with_index and not index_lookback(self.index_closes(), self.as_of, STRATEGIES["v1"].months).isEmpty()

    def lookback(self, version: str) -> DataFrame:
        s = STRATEGIES[version]
        if version == "v2":
            return src.routed(self.window_bars("v2"), self.as_of, min_bars=s.min_bars, table_rows=self.table_rows())
        return src.lookback(self.window_bars(version), self.as_of, s.months, s.min_bars, table_rows=self.table_rows())

    def lookback_unfiltered(self, version: str) -> DataFrame:
        """The strategy's bar window before the minimum-history gate."""
        s = STRATEGIES[version]
        if version == "v2":
            return src.routed(self.window_bars("v2"), self.as_of, min_bars=0, table_rows=self.table_rows())
        return src.lookback(self.window_bars(version), self.as_of, s.months, 0, table_rows=self.table_rows())

    def market(self) -> DataFrame:
        return market_returns(index_lookback(self.index_closes(), self.as_of, STRATEGIES["v1"].months))

    def regime(self) -> DataFrame:
        return market_regime(self.index_closes(), self.as_of)

    # feature rows
    def return_features(self) -> DataFrame:
        return fx.return_ensemble_features(self.lookback("v1"), self.market())

    def return_features_no_index(self) -> DataFrame:
        return fx.return_features_without_index(self.lookback("v1"))

    def direction_features(self) -> DataFrame:
        return fx.direction_features(self.lookback("v2"))

    def pullback_features(self) -> DataFrame:
        return fx.pullback_features(self.lookback("v3"))

    # sequences
    def ensemble_sequences(self) -> DataFrame:
        cols = fx.RETURN_FEATURES + ["target"]
        z = ds.standardize(self.return_features(), cols)
        return ds.sliding_windows(z, fx.RETURN_FEATURES, "target", STRATEGIES["v1"].window)

    def direction_sequences(self) -> DataFrame:
        z = ds.standardize(self.direction_features(), fx.DIRECTION_FEATURES)
        return ds.sliding_windows(z, fx.DIRECTION_FEATURES, "cls", STRATEGIES["v2"].window)

    def standardized_pullback(self) -> DataFrame:
        cols = fx.PULLBACK_FEATURES + ["target"]
        z = ds.standardize(self.pullback_features(), cols, suffix="_z")
        return z.select("symbol", "date", *[f"{c}_z" for c in cols])

    def pullback_sequences(self) -> DataFrame:
        z = self.standardized_pullback()
        feats = [f"{c}_z" for c in fx.PULLBACK_FEATURES]
        return ds.sliding_windows(z, feats, "target_z", STRATEGIES["v3"].window)

    def pullback_inference(self) -> DataFrame:
        feats = [f"{c}_z" for c in fx.PULLBACK_FEATURES]
        return ds.last_window(self.standardized_pullback(), feats, STRATEGIES["v3"].window)


def _folder(spark: SparkSession, root: str) -> Folder:
    return Folder(spark, root)


def spike_screen_job(spark: SparkSession, root: str) -> DataFrame:
    return fx.spike_screen(_folder(spark, root).lookback("v3"))


def pullback_watch_job(spark: SparkSession, root: str) -> DataFrame:
    return fx.pullback_watch(_folder(spark, root).lookback("v3"))


def features_return_ensemble_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).return_features()


def features_return_no_index_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).return_features_no_index()


def features_direction_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).direction_features()


def features_pullback_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).pullback_features()


def scaler_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return ds.scaler_stats(_folder(spark, root).pullback_features(), fx.PULLBACK_FEATURES + ["target"])


def standardized_features_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).standardized_pullback()


def training_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).pullback_sequences()


def inference_windows_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).pullback_inference()


def ensemble_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).ensemble_sequences()


def direction_sequences_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).direction_sequences()


def chronological_split_job(spark: SparkSession, root: str) -> DataFrame:
    return ds.chronological_split(_folder(spark, root).return_features(), STRATEGIES["v1"].window)


def class_mean_return_job(spark: SparkSession, root: str) -> DataFrame:
    return sc.class_mean_return(_folder(spark, root).direction_features())


def market_returns_job(spark: SparkSession, root: str) -> DataFrame:
    return market_returns(_folder(spark, root).index_closes())


def market_regime_job(spark: SparkSession, root: str) -> DataFrame:
    return _folder(spark, root).regime()


# ---- scoring with stand-in members ---------------------------------------------------

def _global_series(folder: Folder) -> DataFrame:
    return folder.bars().where(F.col("vendor") == "global").select("symbol", "date", "close")


def stand_in_members_job(spark: SparkSession, root: str) -> DataFrame:
    members = sc.tail_members(_global_series(_folder(spark, root)), 5)
    return sc.with_probability(members)


def return_ensemble_scores(folder: Folder) -> DataFrame:
    series = _global_series(folder)
    return sc.return_ensemble_scores(sc.tail_members(series, 5), sc.last_close(series))


def return_ensemble_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return return_ensemble_scores(_folder(spark, root))


def direction_scores(folder: Folder) -> DataFrame:
    routed = folder.lookback("v2").select("symbol", "date", "close")
    members = sc.with_probability(sc.tail_members(routed, 3))
    feats = folder.direction_features()
    members = members.join(feats.select("symbol").distinct(), "symbol", "left_semi")
    return sc.direction_scores(members, sc.last_close(routed), sc.class_mean_return(feats))


def direction_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return direction_scores(_folder(spark, root).reduced())


def pullback_scores(folder: Folder) -> DataFrame:
    members = sc.tail_members(_global_series(folder), 1).where(F.col("member") == 0)
    watch = fx.pullback_watch(folder.lookback("v3"))
    return sc.pullback_scores(watch, members.select("symbol", "prediction"), folder.regime())


def pullback_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return pullback_scores(_folder(spark, root).reduced())


def stand_in_forecasts(folder: Folder) -> dict[str, DataFrame]:
    """Forecast rows of each strategy, scored from the stand-in members over one set of reduced bars."""
    folder = folder.reduced()
    scored = {"v1": return_ensemble_scores(folder), "v2": direction_scores(folder), "v3": pullback_scores(folder)}
    return {v: rows.select(F.lit(v).alias("version"), "symbol", "pred_price", "expected_return", "confidence")
            for v, rows in scored.items()}


def forecast_payload_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish the payload of every strategy under ``out_dir`` (else a new folder) and return what was published."""
    out = out_dir or fresh_folder(spark, "payloads")
    for version, forecasts in stand_in_forecasts(_folder(spark, root)).items():
        publish.write_payload(forecasts, out, version)
    return spark.read.schema("payload string, version string").json(out).select("version", "payload")


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_LOOKBACK_24 = src.BARS_LOOKBACK_SQL.replace("INTERVAL 36 MONTH", "INTERVAL 24 MONTH").replace(">= 50", ">= 60")

_SCREEN = f"""
WITH lb AS ({_LOOKBACK_24}),
s AS (
  SELECT *, ROW_NUMBER() OVER w - 1 AS i, COUNT(*) OVER (PARTITION BY symbol) AS n,
         CASE WHEN COUNT(volume) OVER r = 60 THEN AVG(CAST(volume AS DOUBLE)) OVER r END AS ma60,
         CASE WHEN COUNT(close) OVER t = 10 THEN MAX(close) OVER t END AS high10
  FROM lb
  WINDOW w AS (PARTITION BY symbol ORDER BY date),
         r AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW),
         t AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
),
f AS (SELECT *, CASE WHEN volume > 2 * ma60 THEN 1 ELSE 0 END AS spike FROM s),
g AS (
  SELECT symbol, SUM(spike) FILTER (WHERE i >= n - 15) AS spikes,
         MAX(date) FILTER (WHERE i >= n - 15 AND spike = 1) AS last_spike_date
  FROM f GROUP BY symbol
)
"""

SPIKE_SCREEN_SQL = _SCREEN + "SELECT symbol, CAST(spikes AS INT) AS spikes, last_spike_date FROM g WHERE spikes > 0"

PULLBACK_WATCH_SQL = _SCREEN + """
SELECT f.symbol, f.date AS last_date, f.close AS last_close, 100 * (f.close / f.high10 - 1) AS dist,
       COALESCE(100 * (f.close / f.high10 - 1) BETWEEN -8 AND -3, false) AS in_pullback
FROM f JOIN g USING (symbol) WHERE g.spikes > 0 AND f.i = f.n - 1
"""

MARKET_RETURNS_SQL = f"""
WITH c AS ({INDEX_CLOSES_SQL}),
cal AS (SELECT DISTINCT date FROM c),
names AS (SELECT unnest(['KOSPI', 'SP500', 'EXCHANGE_RATE', 'VIX', 'SOX_SEMI']) AS index_name),
grid AS (SELECT index_name, date, c.close FROM cal CROSS JOIN names LEFT JOIN c USING (index_name, date)),
p AS (SELECT *, last_value(close IGNORE NULLS) OVER (PARTITION BY index_name ORDER BY date
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS p FROM grid),
r AS (SELECT index_name, date,
             COALESCE(p / lag(p) OVER (PARTITION BY index_name ORDER BY date) - 1, 0) AS r FROM p)
SELECT date,
       MAX(r) FILTER (WHERE index_name = 'KOSPI') AS kospi,
       MAX(r) FILTER (WHERE index_name = 'SP500') AS sp500,
       MAX(r) FILTER (WHERE index_name = 'EXCHANGE_RATE') AS exchange_rate,
       MAX(r) FILTER (WHERE index_name = 'VIX') AS vix,
       MAX(r) FILTER (WHERE index_name = 'SOX_SEMI') AS sox_semi
FROM r GROUP BY date
"""

MARKET_REGIME_SQL = f"""
WITH c AS ({INDEX_CLOSES_SQL}),
w AS (SELECT * FROM c WHERE index_name IN ('KOSPI', 'SP500')
        AND date > DATE '2026-12-31' - INTERVAL 3 MONTH AND date <= DATE '2026-12-31'),
cal AS (SELECT DISTINCT date FROM w),
names AS (SELECT unnest(['KOSPI', 'SP500']) AS index_name),
grid AS (SELECT index_name, date, w.close FROM cal CROSS JOIN names LEFT JOIN w USING (index_name, date)),
tail AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY index_name ORDER BY date DESC) AS k FROM grid),
s AS (
  SELECT index_name, MAX(close) FILTER (WHERE k = 1) AS last,
         CASE WHEN COUNT(*) = 20 AND COUNT(close) = 20 THEN AVG(close) END AS ma
  FROM tail WHERE k <= 20 GROUP BY index_name
)
SELECT CASE index_name WHEN 'KOSPI' THEN 'KR' ELSE 'US' END AS market,
       COALESCE(NOT (last < ma), true) AS trend_ok
FROM s
"""

_STAND_IN = f"""
WITH clean AS ({src.CLEAN_BARS_SQL}),
s AS (
  SELECT symbol, 100 * (close / lag(close) OVER w - 1) AS ret,
         ROW_NUMBER() OVER w AS i, COUNT(*) OVER (PARTITION BY symbol) AS n
  FROM clean WHERE vendor = 'global'
  WINDOW w AS (PARTITION BY symbol ORDER BY date)
),
m AS (SELECT DISTINCT symbol, CAST(unnest(range(5)) AS INT) AS member FROM s),
members AS (
  SELECT m.symbol, m.member, s.ret AS prediction
  FROM m LEFT JOIN s ON s.symbol = m.symbol AND s.i = s.n - m.member
)
"""

STAND_IN_MEMBERS_SQL = _STAND_IN + """
SELECT symbol, member, prediction,
       CASE WHEN prediction IS NOT NULL THEN least(greatest(0.5 + prediction / 20, 0.0), 1.0) END AS prob
FROM members
"""

RETURN_ENSEMBLE_SCORES_SQL = _STAND_IN + f""",
closes AS (SELECT symbol, arg_max_null(close, date) AS last_close FROM clean WHERE vendor = 'global' GROUP BY symbol),
agg AS (SELECT symbol, COUNT(prediction) AS k, AVG(prediction) AS expected_return,
               STDDEV_POP(prediction) AS spread FROM members GROUP BY symbol)
SELECT symbol, last_close, expected_return, spread, last_close * (1 + expected_return / 100) AS pred_price,
       least(greatest(95 - 10 * spread, 50.0), 99.0) AS confidence
FROM agg JOIN closes USING (symbol) WHERE k = 5 AND last_close IS NOT NULL
"""
