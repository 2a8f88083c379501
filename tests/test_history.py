"""Published forecasts read back: entries that do not count, and the session each forecast was made for."""

import datetime as dt
import json

from tickwise.plans import history

UTC = dt.timezone.utc
RUNS = "run_id long, version string, started_at timestamp, trigger_kind string"
UPLOADS = "run_id long, sent_at timestamp, http_status int, body string"


def at(text):
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def body(**entries):
    return json.dumps({k.replace("_", "."): dict(zip(("pred", "expected_return", "confidence"), v)) for k, v in entries.items()})


def test_entries_and_what_is_set_aside(spark, tmp_path):
    # All uploads are made up for the test, the broken ones on purpose.
    good = ("$2.67", "-0.52%", "85.3점")
    runs = spark.createDataFrame([(i, "v1", at(f"2026-03-0{1 + i % 3}T22:00"), "manual") for i in range(1, 12)], RUNS)
    sent = at("2026-03-09T00:00")
    rows = [(1, sent, 200, body(ABCD=good, EFGH=("$nan", "1.00%", "50.0점"), IJKL=("$1.00", "1.00%"))),
            (4, sent, 200, json.dumps({"005930": {"pred": "71,234", "expected_return": "1.5%", "confidence": "60점"}})),
            (7, sent - dt.timedelta(1), 200, body(ABCD=("$9.99", "9%", "9점"))),
            (10, sent, 200, body(ABCD=("$3.00", "inf%", "70점"))),
            (2, sent, 500, body(ABCD=good)), (3, sent, None, body(ABCD=good)), (5, sent, 200, body(ABCD=good)[:-3]),
            (6, sent, 200, None), (8, sent, 200, body(ABCD=("$4.00", "2%", "70점"))), (9, sent, 200, "[1]"),
            (11, sent, 200, body(ABCD=good) + " x"), (99, sent, 200, body(ABCD=good))]
    uploads = spark.createDataFrame(rows + rows[:4], UPLOADS)
    entries, aside = history.upload_entries(uploads, runs)
    found = [(str(r.as_of), r.symbol, r.run_id, r.pred_price, r.expected_return, r.confidence, str(r.prev_as_of), r.prev_return)
             for r in history.forecast_history(entries).orderBy("symbol", "as_of").collect()]
    assert found == [("2026-03-02", "005930", 4, 71234.0, 1.5, 60.0, "None", None),
                     ("2026-03-02", "ABCD", 1, 2.67, -0.52, 85.3, "None", None),
                     ("2026-03-03", "ABCD", 8, 4.0, 2.0, 70.0, "2026-03-02", -0.52)]
    assert {(r.run_id, r.symbol, r.reason) for r in aside.collect()} == {
        (1, "EFGH", "invalid_entry"), (1, "IJKL", "invalid_entry"), (10, "ABCD", "invalid_entry"), (2, None, "refused"),
        (3, None, "refused"), (5, None, "unreadable"), (6, None, "unreadable"), (9, None, "unreadable"),
        (11, None, "unreadable"), (99, None, "unknown_run")}
    uploads.write.parquet(f"{tmp_path}/uploads.parquet")
    runs.write.parquet(f"{tmp_path}/bot_runs.parquet")
    for _ in range(2):  # a second run replaces the first
        assert history.forecast_history_job(spark, str(tmp_path), f"{tmp_path}/out").count() == 3
    assert spark.read.parquet(f"{tmp_path}/out/set_aside").count() == 10


def test_the_session_after_the_run_started(spark):
    bars = spark.createDataFrame(
        [(v, s, dt.date(2026, 3, d), float(o), float(c)) for v, s, d, o, c in [
            ("global", "ABCD", 5, 10, 10), ("global", "ABCD", 6, 10, 11), ("global", "ABCD", 9, 11, 22),
            ("global", "000660.KS", 5, 50, 100), ("global", "000660.KS", 6, 100, 110), ("kr_local", "000660", 6, 100, 90)]],
        "vendor string, symbol string, date date, open double, close double")
    cases = [  # New York opens at 14:30 UTC on 6 March and, in summer time, at 13:30 on 9 March; Seoul at 00:00
        ("v1", "ABCD", "2026-03-06T14:29:59", 6, 10.0), ("v3", "ABCD", "2026-03-06T14:30", 9, 100.0),
        ("v2", "ABCD", "2026-03-09T13:29:59", 9, 100.0), ("v1", "ABCD", "2026-03-09T13:30", None, None),
        ("v1", "000660", "2026-03-05T23:59", 6, 10.0), ("v2", "000660", "2026-03-05T23:59", 6, -10.0),
        ("v3", "000660", "2026-03-06T00:00", None, None), ("v3", "000660", "2026-03-04T12:00", 5, None),
        ("v1", "035720.KQ", "2026-03-05T23:59", None, None)]
    rows = [(v, dt.date(2026, 1, 1 + i), s, at(t), 1.0, 75.0) for i, (v, s, t, _, _) in enumerate(cases)]
    forecasts = spark.createDataFrame(rows, "version string, as_of date, symbol string, started_at timestamp, "
                                            "expected_return double, confidence double")
    outcomes = history.forecast_outcomes(forecasts, bars)
    found = outcomes.orderBy("as_of").collect()
    assert [(r.target_date and r.target_date.day, r.actual_return and round(r.actual_return, 9)) for r in found] == [c[3:] for c in cases]
    assert [r.hit for r in found] == [None if c[4] is None else c[4] > 0 for c in cases]
    bands = {r.version: (r.band, r.forecasts, r.hit_rate) for r in history.confidence_calibration(outcomes).collect()}
    assert bands == {"v1": (70, 2, 1.0), "v2": (70, 2, 0.5), "v3": (70, 1, 1.0)}
