"""Load jobs against plain batch-by-batch loops over the same rows."""

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from barlytics.plans import loads as load_jobs
from barlytics.plans.loads import (
    apply_batches,
    batch_counts,
    classify_load_rows,
    conflicting_rows,
    first_versions,
    invalid_rows,
    latest_versions,
    load_prices_ignore,
    load_strict,
    price_history,
    prices_as_of,
    quarantined_rows,
    restart_price_load,
    upsert_prices,
)
from barlytics.sources.tables import read_table
from tests.conftest import assert_same_rows

VALUES = ["Open", "High", "Low", "Close", "AdjClose", "Volume"]


def _batches(loads):
    rows = [r.asDict() for r in loads.collect()]
    order = sorted({(r["loaded_at"], r["batch_id"]) for r in rows})
    by_batch = {b: [r for r in rows if r["batch_id"] == b] for _, b in order}
    return [b for _, b in order], by_batch


def _invalid(batch_rows):
    keyable = [r for r in batch_rows if r["Date"] is not None and r["Ticker"] is not None and len(r["Ticker"]) <= 10]
    counts = Counter((r["Ticker"], r["Date"]) for r in keyable)
    valid = [r for r in keyable if counts[(r["Ticker"], r["Date"])] == 1]
    return len(batch_rows) - len(valid), valid


def _loads_with_odd_rows(spark, small_dir):
    loads = read_table(spark, small_dir, "price_loads")
    first = loads.agg(F.min("batch_id")).first()[0]
    # Made-up odd rows: a NULL key, a long ticker, a key twice in one batch,
    # and a lower-case ticker that must stay apart from its upper-case form.
    extra = spark.createDataFrame(
        [
            (first, None, "AAA", 1.0),
            (first, "2030-01-02", "ABCDEFGHIJK", 2.0),
            (first, "2030-01-03", "DUP", 3.0),
            (first, "2030-01-03", "DUP", 4.0),
            (first, "2030-01-04", "low", 5.0),
            (first, "2030-01-04", "LOW", 6.0),
        ],
        "batch_id bigint, d string, Ticker string, Close double",
    )
    loaded_at = loads.where(F.col("batch_id") == first).agg(F.max("loaded_at")).first()[0]
    extra = extra.select(
        "batch_id",
        F.lit(loaded_at).alias("loaded_at"),
        F.col("d").cast("date").alias("Date"),
        "Ticker",
        *[F.lit(None).cast("double").alias(c) for c in ("Open", "High", "Low")],
        "Close",
        F.lit(None).cast("double").alias("AdjClose"),
        F.lit(None).cast("bigint").alias("Volume"),
    )
    return loads.unionByName(extra)


def test_skip_and_upsert_tables(spark, small_dir):
    loads = _loads_with_odd_rows(spark, small_dir)
    order, by_batch = _batches(loads)
    first, last, conflicts, invalid = {}, {}, 0, 0
    for b in order:
        bad, valid = _invalid(by_batch[b])
        invalid += bad
        for r in valid:
            key = (r["Ticker"], r["Date"])
            if key in first:
                conflicts += 1
            else:
                first[key] = (b, tuple(r[c] for c in VALUES))
            last[key] = (b, tuple(r[c] for c in VALUES))
    classified = classify_load_rows(loads)
    got_first = {(r["Ticker"], r["Date"]): (r["batch_id"], tuple(r[c] for c in VALUES)) for r in first_versions(classified).collect()}
    got_last = {(r["Ticker"], r["Date"]): (r["batch_id"], tuple(r[c] for c in VALUES)) for r in latest_versions(classified).collect()}
    assert got_first == first
    assert got_last == last
    assert invalid_rows(classified).count() == invalid
    assert conflicting_rows(classified).count() == conflicts
    totals = batch_counts(classified).agg(F.sum("inserted"), F.sum("rows")).first()
    assert totals[0] == len(first) and totals[1] == loads.count()
    reasons = {r["Ticker"]: r["reason"] for r in invalid_rows(classified).collect() if r["Ticker"] in ("ABCDEFGHIJK", "DUP")}
    assert reasons == {"ABCDEFGHIJK": "long_ticker", "DUP": "repeated_in_batch"}


def test_strict_load_refuses_whole_batches(spark, small_dir, scratch_dir):
    loads = _loads_with_odd_rows(spark, small_dir)
    order, by_batch = _batches(loads)
    stored, outcome = {}, {}
    for b in order:
        rows = by_batch[b]
        bad, _ = _invalid(rows)
        if bad or any((r["Ticker"], r["Date"]) in stored for r in rows):
            outcome[b] = "refused"
            continue
        for r in rows:
            stored[(r["Ticker"], r["Date"])] = b
        outcome[b] = "loaded"
    result = load_strict(spark, loads, scratch_dir)
    got = {(r["Ticker"], r["Date"]): r["batch_id"] for r in result.table.collect()}
    assert got == stored
    assert {r["batch_id"]: r["status"] for r in result.report.collect()} == outcome
    assert "refused" in outcome.values() and "loaded" in outcome.values()


def test_strict_load_accepts_what_refused_batches_would_have_blocked(spark, scratch_dir):
    """Each batch carries two days and shares one with the next, so every second
    one is refused.  A later call refuses what the table already holds."""
    def batches(numbers):
        rows = [(b, datetime(2024, 2, 1 + b), date(2024, 1, 1 + b + d), "A", 1.0, 5) for b in numbers for d in (0, 1)]
        loads = spark.createDataFrame(rows, "batch_id long, loaded_at timestamp, Date date, Ticker string, Close double, Volume long")
        return loads.withColumns({c: F.col("Close") for c in ("Open", "High", "Low", "AdjClose")})

    first = load_strict(spark, batches(range(6)), scratch_dir)
    assert {r["batch_id"]: (r["reason"], r["rows_stored"]) for r in first.report.collect()} == {
        b: ("key_stored", 0) if b % 2 else (None, 2) for b in range(6)
    }
    second = load_strict(spark, batches(range(4, 9)), scratch_dir)
    assert sorted(r["batch_id"] for r in second.table.collect()) == [0, 0, 2, 2, 4, 4, 6, 6, 8, 8]


@pytest.mark.parametrize(
    "job,table", [(load_prices_ignore, first_versions), (upsert_prices, latest_versions), (restart_price_load, latest_versions)]
)
def test_stopped_loads_go_on_and_quarantine(spark, small_dir, scratch_dir, monkeypatch, job, table):
    loads = _loads_with_odd_rows(spark, small_dir)
    data_dir, state_dir = f"{scratch_dir}/data", f"{scratch_dir}/state"
    loads.write.parquet(f"{data_dir}/price_loads.parquet")
    skip_stored = job is load_prices_ignore
    apply_batches(spark, loads, state_dir, 2, max_groups=1, skip_stored=skip_stored)

    def cut_off(*args):
        load_part(*args)  # the rows are written, but never committed
        raise InterruptedError

    load_part = load_jobs.write_part
    with monkeypatch.context() as patch:
        patch.setattr(load_jobs, "write_part", cut_off)
        with pytest.raises(InterruptedError):
            job(spark, data_dir, state_dir)
    want = classify_load_rows(loads)
    assert_same_rows(job(spark, data_dir, state_dir), table(want))
    assert_same_rows(job(spark, data_dir, state_dir), table(want))
    assert_same_rows(quarantined_rows(spark, state_dir), invalid_rows(want))


def test_price_history(spark, small_dir, scratch_dir):
    loads = _loads_with_odd_rows(spark, small_dir)
    loads.write.parquet(f"{scratch_dir}/price_loads.parquet")
    order, by_batch = _batches(loads)
    table, want, tables = {}, Counter(), {}
    for b in order:
        for r in _invalid(by_batch[b])[1]:
            key, values = (r["Ticker"], r["Date"]), tuple(r[c] for c in VALUES)
            if table.get(key, (None, None))[1] != values:
                want[key] += 1
                table[key] = (b, values)
        tables[b] = dict(table)
    history = price_history(spark, scratch_dir)
    versions = history.groupBy("Ticker", "Date").agg(F.max("version"), F.count("*"), F.count_if(F.col("valid_to").isNull())).collect()
    assert {(r[0], r[1]): r[2] for r in versions} == want
    assert all(r[2] == r[3] and r[4] == 1 for r in versions)
    middle = order[len(order) // 2]
    moment = min(r["loaded_at"] for r in by_batch[middle])
    stood = prices_as_of(history, F.lit(moment)).collect()
    assert {(r["Ticker"], r["Date"]): (r["batch_id"], tuple(r[c] for c in VALUES)) for r in stood} == tables[middle]
