"""Job market trends: weekly skill shares and forecasts, a pay index, and activity per city.

Postings are pre-aggregated by day, week or month, so windows never run over individual postings.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dense_rank,
    exp,
    explode,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    ln,
    sequence,
    trunc,
    try_divide,
    unix_date,
    when,
)

from lokerlens.analytics.common import SALARY, STRATUM_COLUMNS, aggregate_skill_stats
from lokerlens.functions import dates, numbers, offers, postings
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.rules import OrderedRuleSet, SkillPatterns

TRAILING_WEEKS = 4
FORECAST_WEEKS = 4
ACTIVE_DAYS = 30

_DAYS_PER_WEEK = 7


def filter_valid_dates(cleaned: DataFrame) -> DataFrame:
    """Parse ``posted_date`` into a ``day`` column and drop postings without a valid date."""
    with_day = cleaned.withColumn("day", dates.exact_day("posted_date"))
    return filter_without_pushdown(with_day, col("day").isNotNull())


def compute_skill_trend(
    cleaned: DataFrame, patterns: SkillPatterns, trailing_weeks: int = TRAILING_WEEKS
) -> DataFrame:
    """Compute each skill's share of postings per week and over a trailing window."""
    with_week = filter_valid_dates(cleaned).withColumn(
        "week_start", dates.week_start(col("day"))
    )
    trailing_window = (
        Window.partitionBy("skill")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-(trailing_weeks - 1) * _DAYS_PER_WEEK, Window.currentRow)
    )
    return aggregate_skill_stats(with_week, patterns, ["week_start"]).select(
        "skill",
        "week_start",
        col("postings").alias("week_postings"),
        "holders",
        (col("holders") / col("postings")).alias("share"),
        (
            F.sum("holders").over(trailing_window)
            / F.sum("postings").over(trailing_window)
        ).alias("trailing_share"),
    )


def latest_collection_week(raw: DataFrame) -> Column:
    """Return the Monday of the latest collection week as a scalar subquery."""
    return raw.agg(dates.week_start(dates.utc_day(F.max("collected_at")))).scalar()


def forecast_skill_share(
    trend: DataFrame, origin: Column, weeks: int = FORECAST_WEEKS
) -> DataFrame:
    """Forecast each skill's share for the ``weeks`` after ``origin`` by a linear fit to ``trend``.

    Weeks are weighted by posting count. Time is centred before fitting for numerical stability.
    """
    weight = col("week_postings")
    share = col("share")
    time = unix_date("week_start").cast("double")
    offset = time - col("centre")
    skill_window = Window.partitionBy("skill")
    mean_time = F.sum(weight * time).over(skill_window) / F.sum(weight).over(
        skill_window
    )
    coefficients = (
        trend.withColumn("centre", mean_time)
        .groupBy("skill", "centre")
        .agg(
            (F.sum("holders") / F.sum(weight)).alias("level"),
            try_divide(
                F.sum(weight * offset * share), F.sum(weight * offset * offset)
            ).alias("slope"),
        )
    )
    prediction = col("level") + coalesce("slope", lit(0.0)) * offset
    return (
        coefficients.withColumn("weeks_ahead", explode(sequence(lit(1), lit(weeks))))
        .withColumn("week_start", date_add(origin, col("weeks_ahead") * _DAYS_PER_WEEK))
        .select(
            "skill",
            "weeks_ahead",
            "week_start",
            least(greatest(prediction, lit(0.0)), lit(1.0)).alias("forecast_share"),
        )
    )


def compute_monthly_pay_index(
    cleaned: DataFrame, city_rules: OrderedRuleSet
) -> DataFrame:
    """Compute the geometric mean of plausible pay and a mix-adjusted index per posting month.

    Each month is compared with the previous one within every stratum (city, seniority, education)
    that has salaries in both, weighted by the precision of that comparison. The changes are chained
    and rebased so the average posting is 100. A higher share of senior postings raises the mean but
    not the index. A month with no comparable strata carries the previous level forward.
    """
    n = col("n")
    salaried = col("salaried")
    mean = col("mean_log_pay")
    month_window = Window.orderBy("month_start")
    full_window = month_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def lag_in_stratum(value: Column) -> Column:
        return lag(value).over(
            Window.partitionBy(*STRATUM_COLUMNS).orderBy("month_start")
        )

    month_no = col("month_no")
    level = col("level")
    weight = when(
        lag_in_stratum(month_no) == month_no - 1, 1 / (1 / n + 1 / lag_in_stratum(n))
    )
    base_level = F.sum(level * salaried).over(full_window) / F.sum(salaried).over(
        full_window
    )
    return (
        filter_valid_dates(cleaned)
        .withColumns({"city": city_rules.city(), "month_start": trunc("day", "month")})
        .withColumn("log_pay", ln(offers.plausible_pay(col(SALARY))))
        .groupBy(*STRATUM_COLUMNS, "month_start")
        .agg(count("log_pay").alias("n"), avg("log_pay").alias("mean_log_pay"))
        .filter(n > 0)
        .withColumn("month_no", dense_rank().over(month_window))
        .withColumns({"weight": weight, "change": mean - lag_in_stratum(mean)})
        .groupBy("month_start")
        .agg(
            F.sum(n).alias("salaried"),
            exp(F.sum(n * mean) / F.sum(n)).alias("typical_salary"),
            expr("coalesce(sum(weight * change) / sum(weight), 0)").alias("step"),
        )
        .withColumn("level", F.sum("step").over(month_window))
        .select(
            "month_start",
            salaried,
            "typical_salary",
            (100 * exp(level - base_level)).alias("pay_index"),
        )
    )


def compute_rolling_city_activity(
    cleaned: DataFrame, city_rules: OrderedRuleSet, active_days: int = ACTIVE_DAYS
) -> DataFrame:
    """Count postings and distinct employers per city and day over a rolling ``active_days`` window.

    Each of an employer's posting days counts only until its next one. These intervals do not
    overlap, so the exact distinct count is a plain sum and no set of names has to be collected.
    """
    employer_days = (
        filter_valid_dates(cleaned)
        .groupBy(city_rules.city(), postings.company_key().alias("company_key"), "day")
        .agg(count("*").alias("postings"))
    )
    next_day = lead("day").over(
        Window.partitionBy("city", "company_key").orderBy("day")
    )
    intervals = (
        employer_days.withColumn(
            "span", least(datediff(next_day, "day"), lit(active_days))
        )
        .groupBy("city", "day", "span")
        .agg(
            F.sum("postings").alias("postings"), count("company_key").alias("employers")
        )
    )
    age = col("age")
    return (
        intervals.withColumn("age", explode(sequence(lit(0), lit(active_days - 1))))
        .groupBy("city", date_add("day", age).alias("as_of"))
        .agg(
            numbers.total("postings", where=age == 0).alias("new_postings"),
            numbers.total("postings").alias("active_postings"),
            numbers.total("employers", where=age < col("span")).alias(
                "active_companies"
            ),
        )
    )
