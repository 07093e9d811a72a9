"""The daily refresh ends the same however it is cut off or split up."""

import pytest

from barlytics.operators.indicators import trading_signals
from barlytics.plans import refresh
from barlytics.plans.downloads import extract_bars
from barlytics.schema import PRICE_COLUMNS
from barlytics.sources.tables import read_quotes, read_table
from tests.conftest import assert_same_rows


def test_stopped_and_split_refreshes(spark, small_dir, scratch_dir, monkeypatch):
    requests = read_table(spark, small_dir, "download_requests").selectExpr("* EXCEPT (run_id)", "request_id % 2 AS run_id")
    quotes = read_quotes(spark, small_dir)
    bars = extract_bars(requests, quotes).where("length(Ticker) <= 10")
    want = trading_signals(bars.select(*PRICE_COLUMNS).distinct())
    first_runs = requests.where("run_id = 0")

    def fail(now, path):
        now.quotes.limit(3).write.parquet(path)  # half an output
        raise InterruptedError

    for step in ("raw", "signals"):
        with monkeypatch.context() as patch:
            patch.setitem(refresh.STEPS, step, fail)
            with pytest.raises(InterruptedError):
                refresh.run_refresh(spark, first_runs, quotes, scratch_dir)
    refresh.run_refresh(spark, first_runs, quotes, scratch_dir)
    done = refresh.run_refresh(spark, requests, quotes, scratch_dir)
    assert_same_rows(spark.read.parquet(done["signals"]), want)
    assert refresh.run_refresh(spark, requests, quotes, scratch_dir) == done
    assert len(refresh.finished_steps(spark, scratch_dir)) == 2
    figures = spark.read.parquet(done["figures"])
    assert figures.count() == want.select("Ticker").distinct().count()
