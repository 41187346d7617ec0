"""Every query of the library as a function of (spark, folder).

``folder`` holds the raw tables as ``<name>.parquet``. Each function reads
and cleans what it needs and returns a lazy DataFrame; jobs that must write
(reports, exports, merges, quarantines, streams) place their folders under
the session's checkpoint directory (see ``loyalty_lens.session``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loyalty_lens.functions.columns import month_start
from loyalty_lens.model import load_data, load_raw
from loyalty_lens.operators.cleaning import clean_activity, clean_members
from loyalty_lens.operators.cleaning import clean_calendar as clean_calendar_text
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.settlement import dedupe_activity
from loyalty_lens.operators.settlement import member_month_statement as _statement
from loyalty_lens.plans import activity_summaries as Y
from loyalty_lens.plans import analyses as A
from loyalty_lens.plans import approximate as X
from loyalty_lens.plans import chart_data as C
from loyalty_lens.plans import jobs as J
from loyalty_lens.plans import lifecycle_analytics as L
from loyalty_lens.plans import member_analytics as M
from loyalty_lens.plans import models as ML
from loyalty_lens.plans import quality_jobs as Qj
from loyalty_lens.plans import statement_analytics as S
from loyalty_lens.plans import table_maintenance as T
from loyalty_lens.schemas import ACTIVITY_NAMES, CALENDAR_COLUMNS, MEMBER_NAMES
from loyalty_lens.session import work_folder


# The cleaned tables and the join.

def clean_loyalty_history(spark: SparkSession, folder: str) -> DataFrame:
    """Member lines typed, lifetime value filled with 0."""
    return load_data(spark, folder).members


def clean_flight_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows typed."""
    return load_data(spark, folder).activity


def clean_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days parsed as dates."""
    return load_data(spark, folder).calendar


def member_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Left join of member lines to activity rows."""
    return A.joined(load_data(spark, folder))


def joined_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The seven measures of every joined row."""
    return A.joined_measures(load_data(spark, folder))


def rows_with_enrollment_year(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows with a known enrollment year: number, year and lifetime value."""
    return A.rows_with_enrollment_year(load_data(spark, folder))


def complete_measure_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The seven measures of complete joined rows."""
    return A.complete_measure_rows(load_data(spark, folder))


# The ten analyses.

def avg_clv_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lifetime value per gender text over the joined rows."""
    return A.avg_clv_by_gender(load_data(spark, folder))


def avg_clv_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lifetime value per education level over the joined rows, highest first."""
    return A.avg_clv_by_education(load_data(spark, folder))


def avg_clv_over_years(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lifetime value per enrollment-year cohort over the joined rows, oldest first."""
    return A.avg_clv_over_years(load_data(spark, folder))


def salary_vs_clv(spark: SparkSession, folder: str) -> DataFrame:
    """(salary, lifetime value) of every joined row with a known salary and a value above 0."""
    return A.salary_vs_clv(load_data(spark, folder))


def avg_clv_by_marital_status(spark: SparkSession, folder: str) -> DataFrame:
    """Mean lifetime value per marital status over the joined rows."""
    return A.avg_clv_by_marital_status(load_data(spark, folder))


def points_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned and redeemed per activity year and month, in time order."""
    return A.points_over_time(load_data(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations of the seven measures over complete joined rows."""
    return A.correlation_matrix(load_data(spark, folder))


def customer_distribution_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Joined rows per province text, largest first."""
    return A.customer_distribution_by_province(load_data(spark, folder))


def total_flights_per_year(spark: SparkSession, folder: str) -> DataFrame:
    """Total flights per activity year, oldest first."""
    return A.total_flights_per_year(load_data(spark, folder))


def points_redeemed_vs_accumulated(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned and redeemed per member over the joined rows."""
    return A.points_redeemed_vs_accumulated(load_data(spark, folder))


# Chart data.

def clv_bar_series(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked bars of the three lifetime-value averages and the province counts."""
    return C.clv_bar_series(load_data(spark, folder))


def line_series(spark: SparkSession, folder: str) -> DataFrame:
    """Line points of the cohort, yearly flights and monthly points charts."""
    return C.line_series(load_data(spark, folder))


def scatter_density(spark: SparkSession, folder: str) -> DataFrame:
    """50 x 50 count grids of the two scatter analyses."""
    return C.scatter_charts(load_data(spark, folder))


def correlation_heatmap_cells(spark: SparkSession, folder: str) -> DataFrame:
    """The correlation matrix as 49 cells with two-decimal labels."""
    return C.correlation_heatmap_cells(load_data(spark, folder))


def monthly_points_dated(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly points with the first day of each month as a date."""
    return C.monthly_points_dated(load_data(spark, folder))


# Member grain.

def members_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members per province of their latest line."""
    return M.members_by_province(load_data(spark, folder).members)


def member_grain_clv_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members and mean lifetime value per value of five demographic dimensions."""
    return M.member_grain_clv_summary(load_data(spark, folder).members)


def current_member_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's latest extract line, cleaned."""
    return latest_lines(load_data(spark, folder).members)


def cancellation_rate_by_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Share of cancelled members per enrollment year and card tier."""
    return M.cancellation_rate_by_cohort(load_data(spark, folder).members)


def salary_band_clv(spark: SparkSession, folder: str) -> DataFrame:
    """Members, mean salary and mean lifetime value per 20,000 salary band."""
    return M.salary_band_clv(load_data(spark, folder).members)


def enrollment_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Enrollments per enrollment month and type, with each month's share of its type."""
    return M.enrollment_seasonality(load_data(spark, folder).members)


def members_without_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Members that no activity row carries."""
    d = load_data(spark, folder)
    return M.members_without_activity(d.members, d.activity)


def orphan_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Activity under loyalty numbers that no member line has, per number."""
    d = load_data(spark, folder)
    return M.orphan_activity(d.activity, d.members)


def flights_per_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, distance and rows per calendar quarter, months mapped by the calendar."""
    d = load_data(spark, folder)
    return M.flights_per_quarter(d.activity, d.calendar)


def activity_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty busiest accounts and their share of rows and flights."""
    return M.activity_concentration(load_data(spark, folder).activity)


def companion_share_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Share of flights booked with companions per card tier."""
    d = load_data(spark, folder)
    return M.companion_share_by_card(d.members, d.activity)


def redemption_value_per_point(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar cost per redeemed point per activity month."""
    return M.redemption_value_per_point(load_data(spark, folder).activity)


# Settled statement and what reads it.

def dedupe_flight_activity(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct activity row."""
    return dedupe_activity(load_data(spark, folder).activity)


def member_month_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Settled totals per account and month: repeats removed, restatements applied."""
    return _statement(load_data(spark, folder).activity)


def _stmt(spark: SparkSession, folder: str):
    d = load_data(spark, folder)
    return d, _statement(d.activity)


def member_points_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Running points balance per account and month."""
    return S.member_points_balance(_stmt(spark, folder)[1])


def points_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned per month with the change from the previous calendar month."""
    return S.points_month_over_month(_stmt(spark, folder)[1])


def rolling_three_month_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per account over the current and two previous calendar months."""
    return S.rolling_three_month_flights(_stmt(spark, folder)[1])


def top_members_by_points(spark: SparkSession, folder: str) -> DataFrame:
    """The ten accounts earning the most points in each activity year."""
    return S.top_members_by_points(_stmt(spark, folder)[1])


def flights_pivot_year_month(spark: SparkSession, folder: str) -> DataFrame:
    """Total flights as a year by month grid."""
    return S.flights_pivot_year_month(_stmt(spark, folder)[1])


def outstanding_points_liability(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned, redeemed and outstanding at the end of each month."""
    return S.outstanding_points_liability(_stmt(spark, folder)[1])


def activity_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Account-months whose points lie more than four deviations from the account mean."""
    return S.activity_anomalies(_stmt(spark, folder)[1])


def enrollment_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each enrollment cohort that flew in each statement month."""
    d, stmt = _stmt(spark, folder)
    return M.enrollment_cohort_retention(d.members, stmt)


def redemption_rate_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Points earned, redeemed and their ratio per province of residence."""
    d, stmt = _stmt(spark, folder)
    return M.redemption_rate_by_province(d.members, stmt)


def points_rollup_province_year(spark: SparkSession, folder: str) -> DataFrame:
    """Points by province and year with province, year and overall subtotals."""
    d, stmt = _stmt(spark, folder)
    return M.points_rollup_province_year(d.members, stmt)


def clv_decile_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal member groups by lifetime value with their mean flights."""
    d, stmt = _stmt(spark, folder)
    return M.clv_decile_activity(d.members, stmt)


def distance_per_flight_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Flights, distance and km per flight per province of residence."""
    d, stmt = _stmt(spark, folder)
    return M.distance_per_flight_by_province(d.members, stmt)


def member_engagement_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per member: active months, flights, points and months since last active."""
    d, stmt = _stmt(spark, folder)
    return M.member_engagement_profile(d.members, stmt)


# Approximate views.


def approx_active_members_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts that flew per activity month."""
    return X.approx_active_members_per_month(load_data(spark, folder).activity)


def approx_clv_quantiles_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate lifetime-value quartiles and 90th percentile per education level."""
    return X.approx_clv_quantiles_by_education(load_data(spark, folder).members)


def heavy_hitter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts holding at least one percent of the activity rows."""
    return X.heavy_hitter_accounts(load_data(spark, folder).activity)


def sample_members_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one percent sample of current members."""
    return X.sample_members_by_province(load_data(spark, folder).members)


# Memberships and points over time, and member data for outside analysts.

def redemption_cohort_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each enrollment cohort's earned points that was redeemed, by months since earning."""
    d, stmt = _stmt(spark, folder)
    return L.redemption_cohort_curves(d.members, stmt)


def points_revision_triangle(spark: SparkSession, folder: str) -> DataFrame:
    """Points of each activity month as known at the end of each month of loading."""
    return L.points_revision_triangle(load_data(spark, folder).activity)


def membership_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Share of members still enrolled after each number of months, per card tier."""
    return L.membership_survival_curve(load_data(spark, folder).members)


def clv_group_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether mean lifetime value differs between demographic groups."""
    return L.clv_group_significance(load_data(spark, folder).members)


def unreported_activity_months(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which an enrolled member has no activity row."""
    d = load_data(spark, folder)
    return L.unreported_activity_months(d.members, d.activity)


def anonymous_member_release(spark: SparkSession, folder: str) -> DataFrame:
    """Members without identifiers, in groups of at least ten."""
    return L.anonymous_member_release(load_data(spark, folder).members)


def flying_level_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose monthly flying rose or fell lastingly, and when."""
    return L.flying_level_changes(_stmt(spark, folder)[1])


def active_members_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that flew in any span of months, from stored monthly summaries.

    Rows loaded in time make the first summaries; late ones are merged into them.
    """
    activity, table = load_data(spark, folder).activity, work_folder(spark, "active_members_any_period")
    late = F.coalesce(F.unix_date(F.to_date("loaded_at")) > F.unix_date(F.add_months(month_start("year", "month"), 2)), F.lit(False))
    for rows in (activity.where(~late), activity.where(late)):
        Y.add_to_summaries(spark, table, rows)
    return Y.active_accounts_by_period(Y.stored_summaries(spark, table))


# Jobs that write under the session's checkpoint directory.

def loyalty_report(spark: SparkSession, folder: str) -> DataFrame:
    """The full report: ten analyses written as CSV; returns (result, row_count)."""
    work = work_folder(spark, "loyalty_report")
    return J.run_report(spark, load_raw(spark, folder), os.path.join(work, "output"), os.path.join(work, "work"))


def register_views(spark: SparkSession, folder: str) -> DataFrame:
    """Register the member_activity and calendar views; return their row counts."""
    return J.register_views(load_data(spark, folder))


def correlation_matrix_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the correlation matrix as one labelled CSV file and read it back."""
    work = work_folder(spark, "correlation_matrix_export")
    return J.export_correlation_matrix(spark, load_data(spark, folder), os.path.join(work, "correlation_matrix.csv"))


def csv_round_trip_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the three raw tables through header CSV and count matching rows."""
    return J.csv_round_trip(spark, load_raw(spark, folder), work_folder(spark, "csv_round_trip_ingest"))


def export_statement_partitioned(spark: SparkSession, folder: str) -> DataFrame:
    """Write the statement partitioned by year and month; rows per written partition."""
    path = os.path.join(work_folder(spark, "export_statement_partitioned"), "statement")
    return J.export_statement_partitioned(spark, load_data(spark, folder).activity, path)


def activity_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate activity rows; return the quarantined rows with their first broken rule."""
    return Qj.quarantine_activity(spark, load_raw(spark, folder), work_folder(spark, "activity_quarantine"))


def member_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate member lines; return the quarantined lines with their first broken rule."""
    return Qj.quarantine_members(spark, load_raw(spark, folder), work_folder(spark, "member_quarantine"))


def repair_activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Activity rows whose period or flight total was mended, after writing the whole repaired table."""
    return Qj.repair_activity(spark, load_data(spark, folder).activity, work_folder(spark, "repair_activity_rows"))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each data check of the three raw tables."""
    return Qj.data_quality_summary(load_raw(spark, folder))


def current_members(spark: SparkSession, folder: str) -> DataFrame:
    """The current-member table after merging the whole extract into an empty table."""
    table = os.path.join(work_folder(spark, "current_members"), "current_members")
    return T.merge_current_members(spark, table, load_data(spark, folder).members)


def member_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """The versioned member history with validity periods."""
    table = os.path.join(work_folder(spark, "member_history_scd2"), "member_history")
    return T.merge_member_history(spark, table, load_data(spark, folder).members)


def incremental_activity_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge activity load files, in load order, into the member-month table."""
    table_dir = work_folder(spark, "incremental_activity_merge")
    return T.incremental_activity_merge(spark, load_data(spark, folder).activity, table_dir)


# Models.

def member_segments_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Five behaviour segments of members by flights, points and lifetime value."""
    d, stmt = _stmt(spark, folder)
    model = os.path.join(work_folder(spark, "member_segments_kmeans"), "model")
    return ML.kmeans_segments(ML.segment_features(d.members, stmt), model_path=model)


def churn_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that an eligible member cancels in 2018."""
    d, stmt = _stmt(spark, folder)
    model = os.path.join(work_folder(spark, "churn_propensity_model"), "model")
    return ML.churn_propensity(d.members, stmt, model_path=model)


def clv_regression_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted lifetime value per member with a present raw value."""
    raw = load_raw(spark, folder)
    members = clean_members(
        raw.members.withColumn("raw_customer_lifetime_value", F.col("customer_lifetime_value")),
        extra=["raw_customer_lifetime_value"],
    )
    stmt = _statement(clean_activity(raw.activity))
    model = os.path.join(work_folder(spark, "clv_regression_model"), "model")
    return ML.clv_regression(members, stmt, model_path=model)


def expected_months_enrolled(spark: SparkSession, folder: str) -> DataFrame:
    """Months of the first three years that each member is expected to stay."""
    model = os.path.join(work_folder(spark, "expected_months_enrolled"), "model")
    return ML.expected_months_enrolled(load_data(spark, folder).members, model_path=model)


def next_month_flights_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's expected flights next month, and a test of the method on the last known month."""
    return ML.flights_forecast(_stmt(spark, folder)[1])


def promotion_uplift_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Flights per member-month of 2018 enrollment types against standard enrollments."""
    d, stmt = _stmt(spark, folder)
    return ML.promotion_uplift(d.members, stmt)


# CSV scans: each raw table received as header CSV, read by header name and cleaned.

def scan_calendar_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar received as header CSV, read by header name and cleaned."""
    raw = load_raw(spark, folder)
    path = os.path.join(work_folder(spark, "scan_calendar_csv"), "calendar.csv")
    return J.csv_scan(spark, raw.calendar, CALENDAR_COLUMNS, clean_calendar_text, path)


def scan_loyalty_history_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The member extract received as header CSV, read by header name and cleaned."""
    raw = load_raw(spark, folder)
    path = os.path.join(work_folder(spark, "scan_loyalty_history_csv"), "customer_loyalty_history.csv")
    return J.csv_scan(spark, raw.members, MEMBER_NAMES, clean_members, path)


def scan_flight_activity_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The activity received as header CSV, read by header name and cleaned."""
    raw = load_raw(spark, folder)
    path = os.path.join(work_folder(spark, "scan_flight_activity_csv"), "customer_flight_activity.csv")
    return J.csv_scan(spark, raw.activity, ACTIVITY_NAMES, clean_activity, path)


# Queries of our own.

def member_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Card-tier moves between each member's consecutive extracts."""
    return M.member_tier_migration(load_data(spark, folder).members)


def province_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Raw province spellings with their canonical spelling and line counts."""
    return Qj.province_variants(load_raw(spark, folder).members)


def members_by_canonical_province(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct members per canonical province spelling."""
    return Qj.members_by_canonical_province(load_raw(spark, folder).members)


def points_liability_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Outstanding points per card tier of the account's latest member line."""
    d, stmt = _stmt(spark, folder)
    return M.points_liability_by_card(d.members, stmt)
