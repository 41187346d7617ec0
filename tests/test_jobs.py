"""Jobs that write: report, views, exports, CSV round trip, quarantines and table maintenance."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loyalty_lens import load_data, load_raw
from loyalty_lens.operators.settlement import member_month_statement, settle_partials
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans import jobs as J
from loyalty_lens.plans import table_maintenance as T
from loyalty_lens.schemas import ACTIVITY_COLUMNS, KEY, ddl

from sql_checks import rows_equal


def fresh() -> str:
    return tempfile.mkdtemp(prefix="loyalty-job-")


def _files_content(folder: str) -> list[str]:
    lines = []
    for path in sorted(glob.glob(os.path.join(folder, "*.csv"))):
        with open(path, encoding="utf-8") as f:
            lines.extend(f.read().splitlines())
    return sorted(lines)


def test_report_writes_all_results_and_reruns_identically(spark, sf_small):
    out, work = fresh(), fresh()
    raw = load_raw(spark, sf_small)
    first = {r[0]: r[1] for r in J.run_report(spark, raw, out, work).collect()}
    assert set(first) == set(A.ANALYSES) and first["correlation_matrix"] == 7
    data = load_data(spark, sf_small)
    for name in A.ANALYSES:
        folder = os.path.join(out, f"{name}.csv")
        assert os.path.isdir(folder)
        if name != "correlation_matrix":
            assert first[name] == A.run_analysis(data, name).count()
    matrix_files = glob.glob(os.path.join(out, "correlation_matrix.csv", "*.csv"))
    assert len(matrix_files) == 1
    with open(matrix_files[0], encoding="utf-8") as f:
        header = f.readline().strip()
    assert header.startswith(",salary,customer_lifetime_value")
    before = {n: _files_content(os.path.join(out, f"{n}.csv")) for n in A.ANALYSES}
    J.run_report(spark, raw, out, fresh())
    after = {n: _files_content(os.path.join(out, f"{n}.csv")) for n in A.ANALYSES}
    assert before == after


def test_empty_result_keeps_header(spark):
    out = os.path.join(fresh(), "empty.csv")
    J.write_csv(spark.createDataFrame([], "a int, b string"), out)
    assert _files_content(out) == ["a,b"]


def test_register_views_twice(spark, sf_small):
    data = load_data(spark, sf_small)
    first = dict(J.register_views(data).collect())
    second = dict(J.register_views(data).collect())
    assert first == second
    assert first["member_activity"] == A.joined(data).count()
    assert spark.sql("SELECT count(*) FROM calendar").first()[0] == first["calendar"]


def test_correlation_export_round_trip(spark, sf_small):
    data = load_data(spark, sf_small)
    path = os.path.join(fresh(), "matrix.csv")
    expected = [tuple(r) for r in A.correlation_matrix(data).collect()]
    rows_equal([tuple(r) for r in J.export_correlation_matrix(spark, data, path).collect()], expected, True)
    rows_equal([tuple(r) for r in J.export_correlation_matrix(spark, data, path).collect()], expected, True)


def test_csv_round_trip_matches_every_row(spark, odd_dir):
    raw = load_raw(spark, odd_dir)
    result = {r[0]: (r[1], r[2]) for r in J.csv_round_trip(spark, raw, fresh()).collect()}
    assert result["loyalty_history"] == (raw.members.count(),) * 2
    assert result["flight_activity"] == (raw.activity.count(),) * 2
    assert result["calendar_days"] == (raw.calendar.count(),) * 2


def test_partitioned_export_replaces_only_written_months(spark, sf_small):
    activity = load_data(spark, sf_small).activity
    path = os.path.join(fresh(), "statement")
    first = sorted(tuple(r) for r in J.export_statement_partitioned(spark, activity, path).collect())
    again = sorted(tuple(r) for r in J.export_statement_partitioned(spark, activity, path).collect())
    assert first == again
    january = activity.where((F.col("year") == 2017) & (F.col("month") == 1) & (F.col(KEY) % 2 == 0))
    J.export_statement_partitioned(spark, january, path)
    back = spark.read.parquet(path)
    counts = {(r[0], r[1]): r[2] for r in back.groupBy("year", "month").count().collect()}
    full = dict(((y, m), n) for y, m, n in first)
    assert counts[(2017, 1)] < full[(2017, 1)]
    assert all(counts[k] == v for k, v in full.items() if k != (2017, 1))


def test_current_members_merge_is_order_and_batch_independent(spark, odd_dir):
    members = load_data(spark, odd_dir).members
    whole = os.path.join(fresh(), "t")
    expected = sorted(tuple(r) for r in T.merge_current_members(spark, whole, members).collect())
    split = os.path.join(fresh(), "t")
    late = members.where(F.col("extracted_at") >= F.lit("2019-01-15").cast("timestamp"))
    early = members.where(F.col("extracted_at") < F.lit("2019-01-15").cast("timestamp"))
    T.merge_current_members(spark, split, late)
    T.merge_current_members(spark, split, early)
    result = sorted(tuple(r) for r in T.merge_current_members(spark, split, members).collect())
    assert result == expected
    assert len(result) == members.select(KEY).distinct().count()


def test_member_history_versions(spark, odd_dir):
    members = load_data(spark, odd_dir).members
    table = os.path.join(fresh(), "h")
    first_half = members.where(F.col("extracted_at") < F.lit("2019-01-15").cast("timestamp"))
    T.merge_member_history(spark, table, first_half)
    history = T.merge_member_history(spark, table, members)
    assert history.where("is_current").groupBy(KEY).count().where("count <> 1").count() == 0
    assert history.where("is_current").count() == members.select(KEY).distinct().count()
    assert history.count() == members.select(KEY, "extracted_at").distinct().count()
    overlaps = history.alias("a").join(
        history.alias("b"),
        (F.col(f"a.{KEY}") == F.col(f"b.{KEY}")) & (F.col("a.valid_from") < F.col("b.valid_from"))
        & (F.coalesce(F.col("a.valid_to"), F.lit("9999-01-01").cast("timestamp")) > F.col("b.valid_from")),
    )
    assert overlaps.count() == 0


def test_incremental_merge_resumes_and_matches_statement(spark, sf_small):
    activity = load_data(spark, sf_small).activity
    table_dir = fresh()
    T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=200, max_waves=1)
    result = T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=200)
    expected = member_month_statement(activity)
    rows_equal([tuple(r) for r in result.collect()], [tuple(r) for r in expected.collect()])
    assert "staging" not in os.listdir(table_dir)  # the input is not copied
    again = T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=200)
    rows_equal([tuple(r) for r in again.collect()], [tuple(r) for r in expected.collect()])


def _load(file, number, month, loaded, flights=1):
    """A made-up activity row of a load file."""
    return (number, 2017, month, flights, 0, flights, 100.0, 10.0, 0.0, 0.0, loaded, file)


def _made_up_loads(spark):
    """Made-up load files: a late one, a restatement, one without load times, copies and rows that cannot be settled."""
    day = lambda month, day: dt.datetime(2017, month, day, tzinfo=dt.timezone.utc)
    rows = [
        _load("a.csv", 1, 1, day(2, 1)), _load("a.csv", 1, 1, day(2, 1)), _load("a.csv", 2, 1, day(5, 1), 3),
        _load("b.csv", 1, 2, day(3, 1)), _load("b.csv", None, 2, day(3, 1)), _load("b.csv", 3, 13, None),
        _load("/restated/c.csv", 1, 1, day(4, 1), 7), _load("d.csv", 1, 1, day(6, 1), 9), _load("e.csv", 4, 3, None),
    ]
    return spark.createDataFrame(rows, ddl(ACTIVITY_COLUMNS))


def test_incremental_merge_reads_only_the_load_times_of_its_files(spark):
    stored = fresh()
    _made_up_loads(spark).write.mode("overwrite").parquet(stored)
    activity = spark.read.parquet(stored)
    files = activity.where("source_file = 'b.csv'").select("source_file").distinct()
    march = 1_488_326_400_000_000
    rows = T.rows_of_files(activity, files, march, march)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = [line.partition("PushedFilters: ")[2] for line in plan.splitlines() if "PushedFilters: " in line]
    assert any("GreaterThanOrEqual(loaded_at" in filters and "LessThanOrEqual(loaded_at" in filters for filters in pushed)
    assert sorted(r["month"] for r in rows.collect()) == [2, 2, 13]


@pytest.mark.parametrize("files_per_wave", [1, 2, 100])
def test_incremental_merge_of_odd_load_files(spark, files_per_wave):
    activity, table_dir = _made_up_loads(spark), fresh()
    merged = T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=files_per_wave)
    rows_equal([tuple(r) for r in merged.collect()], [tuple(r) for r in member_month_statement(activity).collect()])
    assert spark.read.parquet(os.path.join(table_dir, "quarantine")).count() == 2


def test_incremental_merge_settles_each_year_once_also_after_a_stop(spark, monkeypatch):
    activity, table_dir, calls = _made_up_loads(spark), fresh(), []

    def settle(partials):
        calls.append(partials)
        if len(calls) == 1:
            raise RuntimeError("stopped before the table was written")
        return settle_partials(partials)

    monkeypatch.setattr(T, "settle_partials", settle)
    with pytest.raises(RuntimeError, match="stopped"):
        T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=1)
    merged = T.incremental_activity_merge(spark, activity, table_dir, files_per_wave=1)
    rows_equal([tuple(r) for r in merged.collect()], [tuple(r) for r in member_month_statement(activity).collect()])
    assert len(calls) == 2


def test_report_from_header_csv_files(spark, sf_small):
    """The three tables delivered as header CSV files under their file names give the same results."""
    raw = load_raw(spark, sf_small)
    inputs = fresh()
    J.write_table_csv(raw.calendar.select(*reversed(raw.calendar.columns)), os.path.join(inputs, "calendar.csv"))
    J.write_table_csv(raw.members, os.path.join(inputs, "customer_loyalty_history.csv"))
    J.write_table_csv(raw.activity, os.path.join(inputs, "customer_flight_activity.csv"))
    from_csv = dict(J.run_report(spark, J.read_csv_inputs(spark, inputs), fresh(), fresh()).collect())
    direct = dict(J.run_report(spark, raw, fresh(), fresh()).collect())
    assert from_csv == direct


def write_export(spark, path, row: dict, mode="append"):
    """A made-up export of one line, all of it text."""
    frame = spark.createDataFrame([tuple(row.values())], ", ".join(f"{name} string" for name in row))
    frame.coalesce(1).write.mode(mode).options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def test_exports_with_changing_layouts_are_one_table(spark):
    from loyalty_lens.schemas import ACTIVITY_NAMES, MEMBER_NAMES

    folder = fresh()
    members, activity = os.path.join(folder, "members"), os.path.join(folder, "activity")
    member = {name: None for name in MEMBER_NAMES} | {"loyalty_number": "9007199254740993.0", "city": 'St. "J",\nNew Town\\', "enrollment_month": "3.0"}
    write_export(spark, members, member | {"note": "first", "home": "x"})
    write_export(spark, members, {"note": None} | member | {"loyalty_number": "8"})
    row = {name: None for name in ACTIVITY_NAMES} | {"loyalty_number": "9007199254740993", "year": "2017.0", "total_flights": "4.0"}
    write_export(spark, activity, row)
    write_export(spark, activity, {"note": "late"} | dict(reversed(row.items())) | {"month": "5"})
    joined = J.join_exports(spark, members, activity)
    found = {(r.loyalty_number, r.month): (r.city, r.note, r.home, r.year, r.total_flights, r.activity_note) for r in joined.collect()}
    assert found == {
        (9007199254740993, None): (member["city"], "first", "x", 2017, 4, None),
        (9007199254740993, 5): (member["city"], "first", "x", 2017, 4, "late"),
        (8, None): (member["city"], None, None, None, None, None),
    }
    write_export(spark, activity, {name: value for name, value in row.items() if name != "distance"})
    with pytest.raises(ValueError, match="distance"):
        J.join_exports(spark, members, activity)
