"""What became of published forecasts: their history, the moves that followed, and how far confidence held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.functions.columns import all_digits
from tickwise.plans.runs import LIST_STATE_SQL, UNIVERSE_CTES_SQL, run_day_gate, run_universe
from tickwise.session import fresh_folder
from tickwise.sources import bars as src
from tickwise.sources import feeds

JSON_RULES = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
VALUES = {"pred_price": "pred", "expected_return": "expected_return", "confidence": "confidence"}
#: When a session opens, as minutes after local midnight, for Korean shares and for others.
KOREA_OPEN, NEW_YORK_OPEN = ("Asia/Seoul", 9 * 60), ("America/New_York", 9 * 60 + 30)


def _number(text: str) -> F.Column:
    """The number in a formatted price, return or confidence; null unless it is finite."""
    bare = F.regexp_replace(text, "[$,%점]", "")
    return F.when(bare.rlike(r"^\s*[-+]?[0-9.]+([eE][-+]?[0-9]+)?\s*$"), bare.try_cast("double"))


def upload_entries(uploads: DataFrame, runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The valid forecasts of all uploads, and what was set aside with its reason.

    Forecasts: ``version, as_of, symbol, run_id, started_at, sent_at`` and the typed values.
    Set aside: ``run_id, symbol, reason``, the symbol null where the whole upload is out:
    ``unknown_run``, ``refused`` or ``unreadable``, else ``invalid_entry``. Copies of an
    upload count once.
    """
    one = uploads.dropDuplicates(["run_id"]).join(
        runs.select("run_id", "version", "started_at"), "run_id", "left")
    # The parser stops after the first value, so the body is read inside a larger document that it has to fit.
    around = F.from_json(F.concat(F.lit('{"upload":['), "body", F.lit("]}")), "map<string, array<map<string, string>>>", JSON_RULES)
    found = F.when(F.size(around) == 1, around["upload"])
    reason = (F.when(F.col("version").isNull(), "unknown_run")
              .when(~F.col("http_status").eqNullSafe(200), "refused")
              .when(F.col("entries").isNull(), "unreadable"))
    read = (one.withColumn("entries", F.when((F.size(found) == 1) & F.ltrim("body").startswith("{"), found[0]))
            .withColumn("reason", reason))
    fields = F.from_json("value", ", ".join(f"{name} string" for name in VALUES.values()), JSON_RULES)
    entries = (read.where("reason IS NULL")
               .select("version", F.to_date(F.expr(src.sql_local_date("started_at", "'UTC'"))).alias("as_of"), "run_id",
                       "started_at", "sent_at", F.posexplode("entries").alias("pos", "symbol", "value"))
               .withColumn("fields", fields)
               .select("version", "as_of", "symbol", "run_id", "started_at", "sent_at", "pos",
                       *[_number(f"fields.{field}").alias(name) for name, field in VALUES.items()]))
    valid = " AND ".join(f"{name} IS NOT NULL" for name in VALUES)
    aside = (read.where("reason IS NOT NULL").select("run_id", F.lit(None).cast("string").alias("symbol"), "reason")
             .unionByName(entries.where(f"NOT ({valid})").select("run_id", "symbol", F.lit("invalid_entry").alias("reason"))))
    return entries.where(valid), aside


def latest_entries(entries: DataFrame) -> DataFrame:
    """One forecast per version, day and symbol: that of the upload sent last, then of the greatest run."""
    newest = F.max_by(F.struct("run_id", "started_at", *VALUES), F.struct("sent_at", "run_id", "pos"))
    return entries.groupBy("version", "as_of", "symbol").agg(newest.alias("e")).select("version", "as_of", "symbol", "e.*")


def forecast_history(entries: DataFrame) -> DataFrame:
    """Each day's forecast beside the symbol's previous one of the same version."""
    before = Window.partitionBy("version", "symbol").orderBy("as_of")
    return latest_entries(entries).select(
        "version", "as_of", "symbol", "run_id", *VALUES, F.lag("as_of").over(before).alias("prev_as_of"),
        F.lag("expected_return").over(before).alias("prev_return"))


def first_session(started_at: str, zone: str, open_minute: int) -> str:
    """SQL for the earliest date whose session in ``zone`` opens after ``started_at``."""
    local = f"unix_micros(from_utc_timestamp({started_at}, '{zone}'))"
    return f"date_from_unix_date(CAST(floor(({local} + {(24 * 60 - open_minute) * 60_000_000}) / 86400000000) AS INT))"


def forecast_outcomes(forecasts: DataFrame, bars: DataFrame) -> DataFrame:
    """What each share did in the session that its forecast was made for.

    ``forecasts`` holds one row per (version, as_of, symbol) with ``started_at``; ``bars`` are
    clean bars. Direction forecasts (``v2``) cover the session from open to close, the others
    the way from the previous close. A forecast meets its session in one pass over the
    series' bars and forecasts in date order, so no forecast is paired with its whole series.
    """
    digits = all_digits("symbol")
    korean = digits | F.col("symbol").endswith(".KQ")
    asked = forecasts.select(
        "version", "as_of", "symbol", "expected_return", "confidence",
        F.when(digits & (F.col("version") == "v2"), "kr_local").otherwise("global").alias("vendor"),
        F.when(digits & (F.col("version") != "v2"), F.concat("symbol", F.lit(".KS"))).otherwise(F.col("symbol")).alias("series"),
        F.when(korean, F.expr(first_session("started_at", *KOREA_OPEN)))
        .otherwise(F.expr(first_session("started_at", *NEW_YORK_OPEN))).alias("date"))
    series = Window.partitionBy("vendor", "series")
    rows = bars.select("vendor", F.col("symbol").alias("series"), "date", "open", "close")
    sessions = rows.select("vendor", "series", "date", F.struct(
        "date", "open", "close", F.lag("close").over(series.orderBy("date")).alias("before")).alias("bar"))
    # Latest first, bars before forecasts of their date: the last bar seen is the first on or after that date.
    later = series.orderBy(F.desc("date"), F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    met = (asked.unionByName(sessions, allowMissingColumns=True)
           .withColumn("bar", F.last("bar", ignorenulls=True).over(later)).where("version IS NOT NULL"))
    start = F.when(F.col("version") == "v2", F.col("bar.open")).otherwise(F.col("bar.before"))
    rose, moved = F.col("expected_return") > 0, F.col("actual_return") > 0
    return (met.withColumn("actual_return", 100 * (F.try_divide(F.col("bar.close"), start) - 1))
            .select("version", "as_of", "symbol", "expected_return", "confidence", F.col("bar.date").alias("target_date"),
                    "actual_return", (rose == moved).alias("hit")))


def confidence_calibration(outcomes: DataFrame) -> DataFrame:
    """Per version and band of ten points of confidence, how often forecasts came true and how far off they were."""
    known = outcomes.where("hit IS NOT NULL").withColumn("band", (F.floor(F.col("confidence") / 10) * 10).cast("int"))
    return known.groupBy("version", "band").agg(
        F.count("*").alias("forecasts"), F.avg(F.col("hit").cast("double")).alias("hit_rate"),
        # Published confidences are decimals; summed as such, the mean does not depend on the order of rows.
        F.expr("CAST(sum(CAST(confidence AS DECIMAL(18, 6))) AS DOUBLE) / count(1)").alias("mean_confidence"),
        F.avg(F.abs(F.col("expected_return") - F.col("actual_return"))).alias("mean_abs_error"))


def run_delivery_report(runs: DataFrame, lists: DataFrame, uploads: DataFrame) -> DataFrame:
    """For every run, what became of its upload, how long it took and how many listed symbols it covered."""
    entries, aside = upload_entries(uploads, runs)
    failed = aside.where("symbol IS NULL").groupBy("run_id").agg(F.min("reason").alias("_failed"))
    listed = run_universe(runs, lists).select("run_id", "symbol")
    sizes = listed.groupBy("run_id").agg(F.count("*").alias("_listed"))
    covered = (listed.join(entries.select("run_id", "symbol").distinct(), ["run_id", "symbol"], "left_semi")
               .groupBy("run_id").agg(F.count("*").alias("_published")))
    sent = uploads.dropDuplicates(["run_id"]).select("run_id", "sent_at", "http_status")
    gated = run_day_gate(runs).select("run_id", F.lit(True).alias("_weekday"))
    rows = runs
    for part in (sent, failed, sizes, covered, gated):
        rows = rows.join(part, "run_id", "left")
    status = (F.when(F.col("sent_at").isNull(), F.when(F.col("_weekday"), "not_sent").otherwise("weekend"))
              .when(F.col("http_status").isNull(), "unanswered")
              .otherwise(F.coalesce("_failed", F.lit("accepted"))))
    seconds = "CAST(floor((unix_micros(sent_at) - unix_micros(started_at)) / 1000000) AS BIGINT) AS seconds_to_send"
    return rows.select("run_id", "version", status.alias("status"), F.expr(seconds),
                       F.coalesce("_listed", F.lit(0)).cast("long").alias("listed"),
                       F.coalesce("_published", F.lit(0)).cast("long").alias("published"))


def run_delivery_report_job(spark: SparkSession, root: str) -> DataFrame:
    return run_delivery_report(feeds.bot_runs(spark, root), feeds.ticker_lists(spark, root), feeds.uploads(spark, root))


def _entries(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return upload_entries(feeds.uploads(spark, root), feeds.bot_runs(spark, root))


def forecast_history_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the history of published forecasts, and beside it what was set aside; return the history."""
    out = out_dir or fresh_folder(spark, "forecast-history")
    entries, aside = _entries(spark, root)
    aside.write.mode("overwrite").parquet(f"{out}/set_aside")
    history = forecast_history(entries)
    history.write.mode("overwrite").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history")


def forecast_outcomes_job(spark: SparkSession, root: str) -> DataFrame:
    bars = src.clean_bars(feeds.bar_feed(spark, root), values=("open", "close"))
    return forecast_outcomes(latest_entries(_entries(spark, root)[0]), bars)


def confidence_calibration_job(spark: SparkSession, root: str) -> DataFrame:
    return confidence_calibration(forecast_outcomes_job(spark, root))


# ---- reference SQL (DuckDB) ----------------------------------------------------------

_HISTORY = """
WITH up AS (SELECT DISTINCT ON (run_id) * FROM uploads),
ok AS (
  SELECT u.run_id, u.sent_at, r.version, r.started_at, CAST(r.started_at AS DATE) AS as_of, CAST(u.body AS JSON) AS body
  FROM up u JOIN bot_runs r USING (run_id)
  WHERE u.http_status = 200 AND CASE WHEN json_valid(u.body) THEN json_type(u.body) = 'OBJECT' ELSE false END
),
keys AS (SELECT *, unnest(json_keys(body)) AS symbol FROM ok),
raw AS (
  SELECT * EXCLUDE (body), json_extract_string(body, '$."' || symbol || '".pred') AS p,
         json_extract_string(body, '$."' || symbol || '".expected_return') AS e,
         json_extract_string(body, '$."' || symbol || '".confidence') AS c FROM keys
),
typed AS (
  SELECT * EXCLUDE (p, e, c), TRY_CAST(regexp_replace(p, '[$,%점]', '', 'g') AS DOUBLE) AS pred_price,
         TRY_CAST(regexp_replace(e, '[$,%점]', '', 'g') AS DOUBLE) AS expected_return,
         TRY_CAST(regexp_replace(c, '[$,%점]', '', 'g') AS DOUBLE) AS confidence FROM raw
),
valid AS (SELECT * FROM typed WHERE isfinite(pred_price) AND isfinite(expected_return) AND isfinite(confidence)),
picked AS (
  SELECT * FROM valid
  QUALIFY ROW_NUMBER() OVER (PARTITION BY version, as_of, symbol ORDER BY sent_at DESC, run_id DESC) = 1
)
"""

FORECAST_HISTORY_SQL = _HISTORY + """
SELECT version, as_of, symbol, run_id, pred_price, expected_return, confidence,
       lag(as_of) OVER w AS prev_as_of, lag(expected_return) OVER w AS prev_return
FROM picked WINDOW w AS (PARTITION BY version, symbol ORDER BY as_of)
"""

_OUTCOMES = _HISTORY + f""",
clean AS ({src.CLEAN_BARS_SQL}),
bars AS (
  SELECT vendor, symbol AS series, date, open, close,
         lag(close) OVER (PARTITION BY vendor, symbol ORDER BY date) AS before,
         date + INTERVAL 9 HOUR AS kr_open, date + INTERVAL 570 MINUTE AS us_open FROM clean
),
asked AS (
  SELECT *, regexp_full_match(symbol, '[0-9]+') AS digits,
         CASE WHEN digits AND version = 'v2' THEN 'kr_local' ELSE 'global' END AS vendor,
         CASE WHEN digits AND version <> 'v2' THEN symbol || '.KS' ELSE symbol END AS series FROM picked
),
met AS (
  SELECT a.version, a.as_of, a.symbol, a.expected_return, a.confidence, MIN(b.date) AS target_date,
         arg_min_null(CASE WHEN a.version = 'v2' THEN b.open ELSE b.before END, b.date) AS start,
         arg_min_null(b.close, b.date) AS finish
  FROM asked a LEFT JOIN bars b ON b.vendor = a.vendor AND b.series = a.series AND
       CASE WHEN a.digits OR a.symbol LIKE '%.KQ' THEN b.kr_open AT TIME ZONE 'Asia/Seoul'
            ELSE b.us_open AT TIME ZONE 'America/New_York' END > a.started_at
  GROUP BY ALL
),
outcomes AS (
  SELECT version, as_of, symbol, expected_return, confidence, target_date, 100 * (finish / start - 1) AS actual_return,
         (expected_return > 0) = (100 * (finish / start - 1) > 0) AS hit FROM met
)
"""

FORECAST_OUTCOMES_SQL = _OUTCOMES + "SELECT * FROM outcomes"

CONFIDENCE_CALIBRATION_SQL = _OUTCOMES + """
SELECT version, CAST(floor(confidence / 10) * 10 AS INT) AS band, COUNT(*) AS forecasts, AVG(CAST(hit AS INT)) AS hit_rate,
       CAST(SUM(CAST(confidence AS DECIMAL(18, 6))) AS DOUBLE) / COUNT(*) AS mean_confidence, AVG(abs(expected_return - actual_return)) AS mean_abs_error
FROM outcomes WHERE hit IS NOT NULL GROUP BY ALL
"""

RUN_DELIVERY_REPORT_SQL = LIST_STATE_SQL + UNIVERSE_CTES_SQL + ",\n" + _HISTORY.strip().removeprefix("WITH ") + """
SELECT r.run_id, r.version,
       CASE WHEN u.run_id IS NULL THEN CASE WHEN isodow(timezone('UTC', r.started_at) + INTERVAL 9 HOUR) > 5 THEN 'weekend' ELSE 'not_sent' END
            WHEN u.http_status IS NULL THEN 'unanswered' WHEN u.http_status <> 200 THEN 'refused'
            WHEN ok.run_id IS NULL THEN 'unreadable' ELSE 'accepted' END AS status,
       CAST(floor((epoch_us(u.sent_at) - epoch_us(r.started_at)) / 1000000) AS BIGINT) AS seconds_to_send,
       (SELECT COUNT(*) FROM universe l WHERE l.run_id = r.run_id) AS listed,
       (SELECT COUNT(DISTINCT l.symbol) FROM universe l JOIN valid v USING (run_id, symbol) WHERE l.run_id = r.run_id) AS published
FROM bot_runs r LEFT JOIN up u USING (run_id) LEFT JOIN ok USING (run_id)
"""
