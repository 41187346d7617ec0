"""How memberships and points develop over time, and member data that may leave the programme.

Every plan first reduces the activity to one row per account and month (or less)
with aggregates that combine before the shuffle. Windows then run over the months
of one account, or over tables whose size only depends on the calendar.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loyalty_lens.functions.columns import OUTER_SPACE_PATTERN, valid_period, zero_if_missing
from loyalty_lens.operators.members import latest_lines
from loyalty_lens.operators.settlement import dedupe_activity, is_restated, settleable
from loyalty_lens.schemas import KEY

COMPARED_DIMENSIONS = ["gender", "education", "marital_status"]
RELEASED_DIMENSIONS = ["province", "gender", "education", "marital_status"]


def _months(year: Column | str, month: Column | str) -> Column:
    """Months since year 0, wide enough for any year an export may hold."""
    year, month = (F.col(c) if isinstance(c, str) else c for c in (year, month))
    return year.cast("bigint") * 12 + month - 1


def _first_day(months: Column) -> Column:
    return F.make_date(F.floor(months / 12).cast("int"), (months % 12 + 1).cast("int"), F.lit(1))


def _utc_day(moment: str) -> Column:
    """The UTC date of a timestamp, whatever time zone the session has."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def redemption_cohort_curves(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Share of the points each enrollment cohort earned that was redeemed within so many months.

    Redemptions use up an account's oldest points first. Number an account's
    points in the order they were earned: a month earns the points up to its
    running total E, and redeems those up to M, the running total of matched
    redemptions. All E and M together cut the points into pieces, and each piece
    has one month of earning and at most one of redemption. Redemptions beyond
    the balance match nothing, so M = R + min(0, lowest E - R so far), with R the
    running total of all redemptions. Negative and missing points count as 0.
    """
    def points(name: str) -> Column:
        return F.greatest(zero_if_missing(name), F.lit(0.0))

    to_date = Window.partitionBy(KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    monthly = stmt.select(KEY, _months("year", "month").alias("at"), points("points_accumulated").alias("earned"), points("points_redeemed").alias("redeemed"))
    totals = monthly.withColumn("e", F.sum("earned").over(to_date)).withColumn("r", F.sum("redeemed").over(to_date))
    totals = totals.withColumn("m", F.col("r") + F.least(F.lit(0.0), F.min(F.col("e") - F.col("r")).over(to_date)))

    def end(total: str, earned_at: Column, redeemed_at: Column) -> Column:
        return F.struct(F.col(total).alias("end"), earned_at.alias("earned_at"), redeemed_at.alias("redeemed_at"))

    at, none = F.col("at"), F.lit(None).cast("bigint")
    ends = totals.select(KEY, F.inline(F.array(end("e", at, none), end("m", none, at))))
    from_last = Window.partitionBy(KEY).orderBy(F.desc("end"))
    pieces = ends.select(
        KEY,
        (F.col("end") - F.lead("end", 1, 0.0).over(from_last)).alias("points"),
        (F.min("redeemed_at").over(from_last) - F.min("earned_at").over(from_last)).alias("age"),
    ).where("points > 0 and age >= 0")

    cohorts = latest_lines(members, columns=["enrollment_year"]).where("enrollment_year is not null").select(KEY, "enrollment_year")
    redeemed = pieces.groupBy(KEY, "age").agg(F.sum("points").alias("points")).join(cohorts, KEY).groupBy("enrollment_year", "age").agg(F.sum("points").alias("points"))
    earned = monthly.groupBy(KEY).agg(F.sum("earned").alias("earned")).join(cohorts, KEY).groupBy("enrollment_year").agg(F.sum("earned").alias("points_earned"))

    # At most one entry per calendar month.
    present = monthly.agg(F.collect_set("at").alias("months"))
    differences = F.transform("months", lambda a: F.transform(F.filter("months", lambda b: b >= a), lambda b: b - a))
    ages = present.select(F.array_distinct(F.flatten(differences))).scalar()
    younger = Window.partitionBy("enrollment_year").orderBy("age").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    curves = earned.withColumn("age", F.explode(ages)).join(redeemed, ["enrollment_year", "age"], "left")
    curves = curves.withColumn("points_redeemed", F.sum(F.coalesce("points", F.lit(0.0))).over(younger))
    return curves.select(
        "enrollment_year", F.col("age").cast("int").alias("months_since_earning"), "points_earned", "points_redeemed",
        F.when(F.col("points_earned") > 0, F.least(F.col("points_redeemed") / F.col("points_earned"), F.lit(1.0))).alias("redeemed_share"),
    )


def points_revision_triangle(activity: DataFrame) -> DataFrame:
    """Points of each activity month as they were known at the end of each month of loading.

    An account's month keeps its value from one load to the next. Values are
    summed by the span of load months in which they held, which leaves a table as
    small as the calendar, and only that is spread over the load months.
    """
    known = F.trunc(_utc_day("loaded_at"), "month")
    month_key = [KEY, "year", "month"]
    restated = F.when(is_restated("source_file"), F.col("loaded_at"))
    rows = dedupe_activity(settleable(activity)).select(*month_key, known.alias("known"), restated.alias("restated_at"), "points_accumulated")
    loads = rows.groupBy(*month_key, "known", "restated_at").agg(F.sum("points_accumulated").alias("points"))
    ordinary = F.col("restated_at").isNull()
    loads = loads.groupBy(*month_key, "known").agg(
        F.sum(F.when(ordinary, F.col("points"))).alias("ordinary"),
        F.max(F.when(~ordinary, F.struct("restated_at", "points"))).alias("restated"),
    )
    in_order = Window.partitionBy(*month_key).orderBy("known")
    latest = F.last("restated", ignorenulls=True).over(in_order)
    held = loads.select(
        "year", "month", "known", F.lead("known").over(in_order).alias("until"),
        latest.alias("latest"), F.sum("ordinary").over(in_order).alias("so_far"),
    ).withColumn("points", zero_if_missing(F.when(F.col("latest").isNotNull(), F.col("latest.points")).otherwise(F.col("so_far"))))
    spans = held.groupBy("year", "month", "known", "until").agg(F.count(F.lit(1)).alias("accounts"), F.sum("points").alias("points"))

    cutoffs = activity.select(F.collect_set(known)).scalar()
    triangle = spans.withColumn("known_month", F.explode(cutoffs)).where("known_month >= known and (until is null or known_month < until)")
    triangle = triangle.groupBy("known_month", "year", "month").agg(F.sum("accounts").alias("accounts"), F.sum("points").alias("points"))
    final = F.max_by("points", "known_month").over(Window.partitionBy("year", "month"))
    return triangle.withColumn("final", final).select(
        "known_month", "year", "month", "accounts", "points", F.when(F.col("final") != 0, F.col("points") / F.col("final")).alias("share_of_latest")
    )


def membership_tenures(members: DataFrame, columns: list[str]) -> DataFrame:
    """Months each member has stayed (tenure) and whether they cancelled (left: 1 or 0), with ``columns`` of their latest line.

    Current members count as enrolled up to the month of their extract. Members
    without a usable enrollment or cancellation month, or with a cancellation
    before enrollment, are left out.
    """
    periods = ["enrollment_year", "enrollment_month", "cancellation_year", "cancellation_month"]
    current = latest_lines(members, columns=[*columns, *[c for c in periods if c not in columns]])
    left = F.col("cancellation_year").isNotNull()
    seen = _utc_day("extracted_at")
    end = F.when(left, F.when(F.col("cancellation_month").between(1, 12), _months("cancellation_year", "cancellation_month"))).otherwise(_months(F.year(seen), F.month(seen)))
    start = F.when(F.col("enrollment_month").between(1, 12), _months("enrollment_year", "enrollment_month"))
    return current.select(KEY, *columns, (end - start).alias("tenure"), left.cast("bigint").alias("left")).where("tenure >= 0")


def membership_survival_curve(members: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of members still enrolled, per card tier and months of tenure."""
    tenures = membership_tenures(members, ["loyalty_card"])
    counts = tenures.groupBy("loyalty_card", "tenure").agg(F.count(F.lit(1)).alias("members"), F.sum("left").alias("cancelled"))
    risk = counts.withColumn("at_risk", F.sum("members").over(Window.partitionBy("loyalty_card").orderBy(F.desc("tenure"))))
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(Window.partitionBy("loyalty_card").orderBy("tenure"))
    return risk.where("cancelled > 0").select("loyalty_card", F.col("tenure").cast("int").alias("tenure_months"), "at_risk", "cancelled", survival.alias("survival"))


def points_by_card_at_time(members: DataFrame, stmt: DataFrame) -> DataFrame:
    """Points earned and redeemed per month and card tier, each account at the tier it held in that month.

    Of the member's lines up to the end of the month the latest one counts; later ones
    never do. Months before the first line, and accounts without any, have no card.
    """
    line_month = _months(F.year(_utc_day("extracted_at")), F.month(_utc_day("extracted_at")))
    versions = members.groupBy(KEY, line_month.alias("since")).agg(F.max(F.struct("extracted_at", "loyalty_card")).alias("line"))
    until = F.lead("since").over(Window.partitionBy(KEY).orderBy("since"))
    versions = versions.select(KEY, "since", until.alias("until"), "line.loyalty_card")
    # The statement has one row per account and month, so no account weighs more than its months.
    months = stmt.select(KEY, "year", "month", _months("year", "month").alias("at"), *[zero_if_missing(c).alias(c) for c in ("points_accumulated", "points_redeemed")])
    held = (months[KEY] == versions[KEY]) & (F.col("at") >= F.col("since")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))
    return months.join(versions, held, "left").groupBy("year", "month", "loyalty_card").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("points_accumulated").alias("points_earned"), F.sum("points_redeemed").alias("points_redeemed")
    )


def flying_level_changes(stmt: DataFrame, least_months: int = 6, least_ratio: float = 16.0) -> DataFrame:
    """Accounts whose monthly flights rose or fell lastingly, and the month of the change.

    An account's months are cut in two where that leaves the smallest squared deviations
    from the two means, with ``least_months`` or more on each side. The change counts if
    the variance between the parts is ``least_ratio`` times that within them, per degree of
    freedom. Months without a statement or without a flight count are skipped.
    """
    rows = stmt.where("total_flights is not null").select(KEY, "year", "month", F.col("total_flights").cast("double").alias("flights"))
    account = Window.partitionBy(KEY)
    in_order = account.orderBy("year", "month")
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    # Deviations from the first month keep the sums small and make them exact for whole numbers.
    rows = rows.withColumn("base", F.first("flights").over(in_order)).withColumn("d", F.col("flights") - F.col("base"))
    sums = rows.select(
        KEY, "year", "month", "base", F.count(F.lit(1)).over(account).alias("n"), F.count(F.lit(1)).over(before).alias("n1"),
        F.sum("d").over(account).alias("s"), F.sum("d").over(before).alias("s1"), F.sum(F.col("d") * F.col("d")).over(account).alias("squares"),
    ).where((F.col("n1") >= least_months) & (F.col("n") - F.col("n1") >= least_months))
    n, n1, s, s1 = (F.col(c) for c in ("n", "n1", "s", "s1"))
    between = s1 * s1 / n1 + (s - s1) * (s - s1) / (n - n1) - s * s / n
    # Rounding makes equal cuts equal although their divisions differ.
    sums = sums.withColumn("between", F.round(between, 6)).withColumn("within", F.round(F.col("squares") - s * s / n - between, 6))
    # Of equal cuts the earliest is the smallest.
    best = F.min(F.struct("within", "year", "month", "between", (F.col("base") + s1 / n1).alias("flights_before"), (F.col("base") + (s - s1) / (n - n1)).alias("flights_after"), "n"))
    cuts = sums.groupBy(KEY).agg(best.alias("cut")).select(KEY, "cut.*")
    return cuts.where((F.col("between") > 0) & (F.col("between") * (F.col("n") - 2) >= least_ratio * F.col("within"))).select(
        KEY, "year", "month", "flights_before", "flights_after", (F.col("between") / (F.col("between") + F.col("within"))).alias("explained_share")
    )


def two_sided_p(t: float, df: float) -> float:
    """Chance that a Student t variable with ``df`` >= 1 degrees of freedom lies at least as far from 0 as ``t``.

    With t = sqrt(df) * tan(angle), the density becomes a power of the angle's
    cosine. It is integrated up to where it vanishes; the error is below 0.00001.
    """
    reach = min(np.pi / 2, 12 / np.sqrt(df))
    start = np.arctan(abs(t) / np.sqrt(df))
    if start >= reach:
        return 0.0

    def area(low: float) -> float:
        edges = np.linspace(low, reach, 20_001)
        return float(np.mean(np.cos((edges[1:] + edges[:-1]) / 2) ** (df - 1)) * (reach - low))

    return area(start) / area(0.0)


@F.pandas_udf(DoubleType())
def _p_values(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) or pd.isna(b) else two_sided_p(a, b) for a, b in zip(t, df)], dtype="float64")


def clv_group_significance(members: DataFrame) -> DataFrame:
    """Welch's t-test of mean lifetime value between every two groups of three demographic dimensions.

    Spellings that differ in case or outer white space are one group. Groups with
    fewer than two members are left out. Without any variance there is no test.
    """
    current = latest_lines(members, columns=[*COMPARED_DIMENSIONS, "customer_lifetime_value"]).where(~F.isnan("customer_lifetime_value"))
    names = [F.struct(F.lit(d).alias("dimension"), F.lower(F.regexp_replace(d, OUTER_SPACE_PATTERN, "")).alias("group")) for d in COMPARED_DIMENSIONS]
    value = F.col("customer_lifetime_value")
    groups = current.select(value, F.inline(F.array(*names))).where("`group` != ''").groupBy("dimension", "group").agg(
        F.count(F.lit(1)).alias("members"), F.avg(value).alias("mean"), F.var_samp(value).alias("variance")
    ).where("members > 1")

    def side(s: str) -> DataFrame:
        return groups.select("dimension", *[F.col(c).alias(f"{c}_{s}") for c in ("group", "members", "mean", "variance")])

    pairs = side("a").join(side("b"), "dimension").where("group_a < group_b")
    a, b = (F.col(f"variance_{s}") / F.col(f"members_{s}") for s in "ab")
    varied = a + b > 0
    share = a / (a + b)
    df = 1 / (share * share / (F.col("members_a") - 1) + (1 - share) * (1 - share) / (F.col("members_b") - 1))
    tested = pairs.withColumn("t", F.when(varied, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(a + b))).withColumn("df", F.when(varied, df))
    p_value = F.when(F.col("t").isNotNull(), _p_values("t", "df"))
    return tested.select("dimension", "group_a", "group_b", "members_a", "members_b", "mean_a", "mean_b", "t", "df", p_value.alias("p_value"))


def unreported_activity_months(members: DataFrame, activity: DataFrame) -> DataFrame:
    """Unbroken runs of months in which a member was enrolled but has no activity row.

    Only months between the first and the last one of the whole activity table
    are expected. A row with 0 flights is a report.
    """
    rows = activity.where(valid_period("year", "month")).select(KEY, _months("year", "month").alias("at"))
    span = rows.select(F.struct(F.min("at").alias("first"), F.max("at").alias("last"))).scalar()
    # At most one entry per calendar month, combined before the shuffle.
    reported = rows.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.collect_set("at").alias("reported"))

    current = latest_lines(members, columns=["enrollment_year", "enrollment_month", "cancellation_year", "cancellation_month"])
    current = current.where("enrollment_year is not null and enrollment_month between 1 and 12")
    left = F.col("cancellation_year").isNotNull() & F.col("cancellation_month").between(1, 12)
    expected = current.select(
        KEY,
        F.greatest(_months("enrollment_year", "enrollment_month"), span.getField("first")).alias("start"),
        F.least(F.when(left, _months("cancellation_year", "cancellation_month")), span.getField("last")).alias("end"),
    ).where("start <= end")
    within = F.filter(F.coalesce("reported", F.array().cast("array<bigint>")), lambda m: m.between(F.col("start"), F.col("end")))
    bounds = expected.join(reported, KEY, "left").select(
        KEY, F.sort_array(F.concat(F.array(F.col("start") - 1, F.col("end") + 1), within)).alias("at")
    )
    gaps = bounds.select(KEY, F.inline(F.arrays_zip(F.expr("slice(at, 1, size(at) - 1)").alias("before"), F.expr("slice(at, 2, size(at) - 1)").alias("after"))))
    gaps = gaps.toDF(KEY, "before", "after").where("after - before > 1")
    return gaps.select(
        KEY, _first_day(F.col("before") + 1).alias("first_month"), _first_day(F.col("after") - 1).alias("last_month"),
        (F.col("after") - F.col("before") - 1).cast("int").alias("months"),
    )


def anonymous_member_release(members: DataFrame, smallest: int = 10) -> DataFrame:
    """Members without identifiers, each described by values that at least ``smallest`` released members share.

    Members of smaller groups lose their marital status, then their education,
    and are withheld if even that leaves too few. Rows come in random order.
    """
    current = latest_lines(members, columns=[*RELEASED_DIMENSIONS, "customer_lifetime_value"])
    groups = current.groupBy(*RELEASED_DIMENSIONS).agg(F.count(F.lit(1)).alias("members")).withColumn("level", F.when(F.col("members") >= smallest, 4))
    for level in (3, 2):
        remaining = F.when(F.col("level").isNull(), F.col("members"))
        together = F.sum(remaining).over(Window.partitionBy(*RELEASED_DIMENSIONS[:level]))
        groups = groups.withColumn("together", together).withColumn("level", F.coalesce("level", F.when(F.col("together") >= smallest, level)))
    groups = groups.where("level is not null").select(*RELEASED_DIMENSIONS, "level").alias("g")

    same = F.lit(True)
    for name in RELEASED_DIMENSIONS:
        same = same & F.col(f"m.{name}").eqNullSafe(F.col(f"g.{name}"))
    value = F.col("m.customer_lifetime_value")
    released = current.alias("m").join(groups, same).select(
        "m.province", "m.gender",
        F.when(F.col("level") >= 3, F.col("m.education")).otherwise("*").alias("education"),
        F.when(F.col("level") == 4, F.col("m.marital_status")).otherwise("*").alias("marital_status"),
        F.when(~F.isnan(value), F.floor(value / 1000)).alias("clv_thousands"),
    )
    return released.orderBy(F.rand())
