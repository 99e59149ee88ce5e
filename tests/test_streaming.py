"""Streaming loads over arrival folders of made-up extract files."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from ledgerlake.plans import marts
from ledgerlake.sources.warehouse import Warehouse
from ledgerlake.streaming import postings as streams
from tests.small_ledger import POSTING_SCHEMA, random_ledger


def _arrive(spark, folder, rows):
    """Deliver each extract as one file, in a folder named after it."""
    df = spark.createDataFrame(rows, POSTING_SCHEMA)
    df.repartition("source_file").write.mode("append").partitionBy("source_file").parquet(folder)


def _waves(data):
    files = sorted({r[5] for r in data["postings"]})
    half = set(files[: len(files) // 2])
    return [r for r in data["postings"] if r[5] in half], [r for r in data["postings"] if r[5] not in half]


def test_incremental_ingest_applies_each_file_once(spark):
    data = random_ledger(11, days=12)
    warehouse = Warehouse.fresh(spark, "test-stream")
    folder = warehouse.scratch_path("arrivals")
    first, second = _waves(data)
    _arrive(spark, folder, first)
    streams.ingest_arrivals(spark, folder, warehouse, files_per_batch=2)
    streams.ingest_arrivals(spark, folder, warehouse, files_per_batch=2)
    _arrive(spark, folder, second)
    streams.ingest_arrivals(spark, folder, warehouse, files_per_batch=3)
    got = sorted(map(tuple, streams.ingested_postings(warehouse).collect()), key=repr)
    expected = sorted(((r[0], r[1], r[2], r[3], r[4], r[5]) for r in data["postings"]), key=repr)
    assert got == expected
    applied = [r.log_message for r in warehouse.read_log().collect()]
    assert len(applied) == len({r[5] for r in data["postings"]}) == len(set(applied))


def test_streaming_turnover_equals_batch(spark):
    data = random_ledger(12, days=12)
    warehouse = Warehouse.fresh(spark, "test-stream-turnover")
    folder = warehouse.scratch_path("arrivals")
    balances = spark.createDataFrame(data["balances"], "on_date string, account_rk bigint, currency_rk bigint, balance_out double")
    rates = spark.createDataFrame(
        data["rates"],
        "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource double, code_iso_num string",
    )
    first, second = _waves(data)
    # Made up for the test: a posting for an early day that arrives with the second wave.
    late = (data["lo"], 1000, 1001, 77.0, 77.0, second[0][5], dt.datetime(2024, 3, 1))
    for wave in (first, [*second, late]):
        _arrive(spark, folder, wave)
        streams.update_turnover(spark, folder, warehouse, files_per_batch=2)
    got = sorted(map(tuple, streams.current_turnover(warehouse, balances, rates).collect()), key=repr)
    postings = spark.createDataFrame([*data["postings"], late], "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount double, debet_amount double, source_file string, loaded_at timestamp_ntz")
    expected = sorted(map(tuple, marts.turnover_mart(postings, balances, rates).collect()), key=repr)
    assert got == expected


def test_small_files_share_a_batch_and_no_state_is_kept(spark):
    warehouse = Warehouse.fresh(spark, "test-stream-batches")
    folder = warehouse.scratch_path("arrivals")
    day = dt.date(2024, 1, 2)
    _arrive(spark, folder, [(day, 1000, 1001, 1.0, 1.0, f"file_{k}.csv", dt.datetime(2024, 1, 3)) for k in range(80)])
    streams.update_turnover(spark, folder, warehouse)
    root = Path(warehouse.root.removeprefix("file:"))
    assert len(list(root.glob("dm/turnover_sums/batch_id=*"))) == 1
    assert (root / "streams/turnover/offsets").is_dir() and not (root / "streams/turnover/state").exists()


def test_many_extracts_are_listed_by_few_tasks(spark):
    warehouse = Warehouse.fresh(spark, "test-stream-listing")
    folder = warehouse.scratch_path("arrivals")
    day = dt.date(2024, 1, 2)
    _arrive(spark, folder, [(day, 1000, 1001, 1.0, 1.0, f"file_{k}.csv", dt.datetime(2024, 1, 5)) for k in range(80)])
    given, status = spark.conf.get(streams.LISTING_TASKS, None), spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("before listing", "")
    spark.range(1).collect()
    last = max(stage for job in status.getJobIdsForGroup("before listing") for stage in status.getJobInfo(job).stageIds)
    streams.watch_late_arrivals(spark, folder, warehouse)
    tasks = [stage.numTasks for stage in map(status.getStageInfo, range(last + 1, last + 40)) if stage]
    assert tasks and max(tasks) <= 2 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(streams.LISTING_TASKS, None) == given


def test_csv_extracts_stream_with_file_names(spark, tmp_path):
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    # Made-up extract files: a NULL amount, a negative amount and a repeated row.
    files = {
        "ft_posting_f_20240102.csv": "2024-01-01;1001;2002;10.5;10.5\n2024-01-01;1001;2002;10.5;10.5\n2024-01-01;3;3;;-4\n",
        "ft_posting_f_20240103.csv": "2024-01-02;2002;1001;7;7.25\n",
    }
    header = "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount\n"
    warehouse = Warehouse.fresh(spark, "test-csv-stream")
    for name, body in files.items():
        (arrivals / name).write_text(header + body, encoding="utf-8")
        streams.ingest_arrivals(spark, str(arrivals), warehouse, files_per_batch=1, fmt="csv")
    got = sorted(map(tuple, streams.ingested_postings(warehouse).collect()), key=repr)
    d1, d2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
    expected = [
        (d1, 1001, 2002, 10.5, 10.5, "ft_posting_f_20240102.csv"),
        (d1, 1001, 2002, 10.5, 10.5, "ft_posting_f_20240102.csv"),
        (d1, 3, 3, None, -4.0, "ft_posting_f_20240102.csv"),
        (d2, 2002, 1001, 7.0, 7.25, "ft_posting_f_20240103.csv"),
    ]
    assert got == sorted(expected, key=repr)


def test_late_arrival_alerts_match_a_direct_count(spark):
    data = random_ledger(13, days=12)
    # Made up for the test: rows delivered well after their business day.
    late = [
        (data["lo"], 1000, 1001, 5.0, 5.0, "ft_posting_f_20240301.csv", dt.datetime(2024, 3, 1, 2)),
        (data["lo"] + dt.timedelta(days=3), 1002, 1003, 6.0, 6.0, "ft_posting_f_20240301.csv", dt.datetime(2024, 3, 1, 3)),
        (dt.date(2024, 2, 28), 1002, 1003, 6.0, 6.0, "ft_posting_f_20240301.csv", dt.datetime(2024, 3, 1, 4)),
    ]
    rows = [*data["postings"], *late]
    warehouse = Warehouse.fresh(spark, "test-late")
    folder = warehouse.scratch_path("arrivals")
    first, second = _waves({"postings": rows})
    for wave in (first, second):
        _arrive(spark, folder, wave)
        streams.watch_late_arrivals(spark, folder, warehouse, files_per_batch=2)
    expected = {}
    for day, *_, source, loaded in rows:
        lag = (loaded.date() - day).days
        if lag > 1:
            n, worst, earliest = expected.get(source, (0, lag, day))
            expected[source] = (n + 1, max(worst, lag), min(earliest, day))
    got = {r.source_file: (r.late_rows, r.max_lag_days, r.earliest_oper_date) for r in streams.late_arrival_report(warehouse).collect()}
    assert got == expected and "ft_posting_f_20240301.csv" in got
