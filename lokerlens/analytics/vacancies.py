"""Record linkage for postings of the same vacancy: cross-board matches, reposts and edits.

A role is identified by employer, job title and city. High-volume roles are aggregated by day
before matching, so the comparison cost scales with their distinct days, not their postings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    greatest,
    lag,
    least,
    lit,
    lower,
    min_by,
    struct,
    transform,
    unix_date,
    when,
)

from lokerlens.analytics.common import SALARY
from lokerlens.functions import cells, dates, postings, text
from lokerlens.operators.components import connected_components
from lokerlens.operators.joins import look_up
from lokerlens.operators.ordered import value_runs
from lokerlens.operators.selection import filter_without_pushdown
from lokerlens.operators.skew import split_hot_keys
from lokerlens.rules import OrderedRuleSet
from lokerlens.session import materialize

ROLE_KEY_COLUMNS = ("company_key", "title", "city")

SAME_VACANCY_DAYS = 14
EPISODE_GAP_DAYS = 30

TRACKED_FIELDS = ("salary_range", "job_requirements")

_ROLE_BOARD_DAY_KEY = ("role", "board", "day")


def repost_episodes(
    cleaned: DataFrame, city_rules: OrderedRuleSet, max_gap_days: int = EPISODE_GAP_DAYS
) -> DataFrame:
    """Sessionize each role's postings into episodes, split at gaps longer than ``max_gap_days``."""
    daily_counts = (
        filter_without_pushdown(_with_role(cleaned, city_rules), _has_dated_role())
        .groupBy(*ROLE_KEY_COLUMNS, "day")
        .agg(count("*").alias("postings"))
    )
    return (
        _with_episode_no(daily_counts, ROLE_KEY_COLUMNS, max_gap_days)
        .groupBy(*ROLE_KEY_COLUMNS, "episode_no")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("posting_days"),
            F.sum("postings").alias("postings"),
        )
    )


def cross_board_matches(
    cleaned: DataFrame, city_rules: OrderedRuleSet, within_days: int = SAME_VACANCY_DAYS
) -> DataFrame:
    """Match postings by role across boards within ``within_days``; return the count and nearest."""
    is_matchable = _has_dated_role() & col("source_platform").isNotNull()
    keyed_postings = materialize(
        filter_without_pushdown(_with_role(cleaned, city_rules), is_matchable).select(
            "row_id",
            SALARY,
            postings.fingerprint(*ROLE_KEY_COLUMNS).alias("role"),
            col("source_platform").alias("board"),
            unix_date("day").alias("day"),
        )
    )
    # Non-skewed roles are shuffled once and matched row by row. A hot key is too large for one
    # task, so it is matched per board and day and the result is joined back to its postings.
    regular_postings, hot_postings = split_hot_keys(keyed_postings, "role")
    regular_counts = regular_postings.withColumn("adverts", lit(1))
    hot_counts = hot_postings.groupBy(*_ROLE_BOARD_DAY_KEY).agg(
        count("*").alias("adverts"),
        F.min("row_id").alias("row_id"),
        min_by(SALARY, "row_id").alias(SALARY),
    )
    match_cols = [*_ROLE_BOARD_DAY_KEY, "match_count", "match"]
    regular_matches = _find_nearest_matches(regular_counts, within_days).select(
        *match_cols, "row_id", SALARY
    )
    hot_matches = look_up(
        hot_postings,
        _find_nearest_matches(hot_counts, within_days).select(*match_cols),
        _ROLE_BOARD_DAY_KEY,
    )
    match = col("match")
    return regular_matches.unionByName(hot_matches).select(
        "row_id",
        "match_count",
        match["row_id"].alias("match_row_id"),
        (match["day"] - col("day")).alias("day_gap"),
        (match["salary"] - col(SALARY)).alias("salary_gap"),
    )


def vacancy_clusters(
    cleaned: DataFrame, city_rules: OrderedRuleSet, within_days: int = SAME_VACANCY_DAYS
) -> DataFrame:
    """Cluster each employer's postings into vacancies using connected components.

    Postings are linked by equal responsibilities, or by the same role at most ``within_days``
    apart. Each link type partitions postings into groups. A posting is an edge between its two
    groups, so the graph has at most one edge per posting rather than one per pair.
    """
    duties = lower("job_responsibilities")
    has_duties = (
        col("company_key").isNotNull() & col("job_responsibilities").isNotNull()
    )
    keyed_postings = materialize(
        _with_role(cleaned, city_rules).select(
            "row_id",
            "day",
            when(_has_dated_role(), postings.fingerprint(*ROLE_KEY_COLUMNS)).alias(
                "role"
            ),
            when(has_duties, postings.fingerprint("company_key", duties)).alias(
                "duties"
            ),
        )
    )

    def get_min_row_ids(*key_cols: str) -> DataFrame:
        non_null = keyed_postings.dropna(subset=key_cols)
        return non_null.groupBy(*key_cols).agg(F.min("row_id").alias("first_row"))

    episode_min_row_id = F.min("first_row").over(
        Window.partitionBy("role", "episode_no")
    )
    role_groups = _with_episode_no(
        get_min_row_ids("role", "day"), ["role"], within_days
    ).select("role", "day", episode_min_row_id.alias("role_group"))
    duties_groups = get_min_row_ids("duties").withColumnRenamed(
        "first_row", "duties_group"
    )
    # Null join keys would skew to one task, so replace each with a unique, non-matching value.
    placeholder_key = col("row_id").cast("string").cast("binary")
    edges = materialize(
        keyed_postings.withColumns(
            {key: coalesce(key, placeholder_key) for key in ("role", "duties")}
        )
        .transform(look_up, role_groups, ["role", "day"], "left")
        .transform(look_up, duties_groups, ["duties"], "left")
        .select(
            "row_id",
            coalesce(least("role_group", "duties_group"), "row_id").alias("node"),
            greatest("role_group", "duties_group").alias("other_node"),
        )
    )

    nodes = (
        edges.groupBy("node")
        .agg(count("*").alias("adverts"))
        .join(connected_components(edges, "node", "other_node"), "node", "left")
        .withColumn("cluster_id", coalesce("component", "node"))
    )
    cluster_sizes = nodes.groupBy("cluster_id").agg(
        F.sum("adverts").alias("cluster_size")
    )
    nodes_with_size = look_up(nodes, cluster_sizes, ["cluster_id"])
    return look_up(edges, nodes_with_size, ["node"]).select(
        "row_id", "cluster_id", "cluster_size"
    )


def build_change_history(
    raw: DataFrame, fields: Sequence[str] = TRACKED_FIELDS
) -> DataFrame:
    """Build an SCD Type 2 history of each posting's ``fields``, with validity intervals."""
    snapshots = raw.select(
        postings.posting_key().alias("posting_key"),
        "collected_at",
        "row_id",
        *(text.or_empty(cells.strip_whitespace(name)).alias(name) for name in fields),
    )
    runs = value_runs(snapshots, "posting_key", "collected_at", "row_id", fields)
    return runs.select(
        col("lowest_row_id").alias("posting_id"),
        col("run_no").cast("int").alias("version_no"),
        *fields,
        col("starts").alias("valid_from"),
        col("ends").alias("valid_to"),
        col("length").alias("sightings"),
    )


def _with_role(cleaned: DataFrame, city_rules: OrderedRuleSet) -> DataFrame:
    return cleaned.withColumns(
        {
            "company_key": postings.company_key(),
            "title": lower("job_title"),
            "city": city_rules.city(),
            "day": dates.exact_day("posted_date"),
        }
    )


def _has_dated_role() -> Column:
    return (
        col("company_key").isNotNull()
        & col("title").isNotNull()
        & col("day").isNotNull()
    )


def _find_nearest_matches(df: DataFrame, within_days: int) -> DataFrame:
    """Return rows with a cross-board role match, adding ``match_count`` and the nearest ``match``.

    Each row represents ``adverts`` postings of one role, board and day, with the ``row_id`` and
    salary of the first. Rows with a null id rank last in that group and contribute no salary.
    """

    def range_window(*partition_cols: str) -> WindowSpec:
        return (
            Window.partitionBy(*partition_cols)
            .orderBy("day")
            .rangeBetween(-within_days, within_days)
        )

    board_window = Window.partitionBy("role", "board").orderBy(
        "day", asc_nulls_last("row_id")
    )
    is_first_of_board_day = ~col("day").eqNullSafe(lag("day").over(board_window))
    day_window = Window.partitionBy("role", "day").orderBy("row_id")
    running_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only a day's first two boards can be nearest: at least one differs from any given row's board.
    is_candidate = col("leads_slot") & (
        count_if("leads_slot").over(running_window) <= 2
    )
    salary = when(col("row_id").isNotNull(), col(SALARY)).alias("salary")
    candidate = when(col("is_offered"), struct("row_id", "day", salary, "board"))

    def with_distance(other: Column) -> Column:
        distance = F.abs(other["day"] - col("day"))
        return when(
            other["board"] != col("board"), struct(distance, other.alias("other"))
        )

    # The windows share one shuffle. This order needs only two sorts: by board and day, then by day.
    return (
        df.repartition("role")
        .withColumn("leads_slot", is_first_of_board_day)
        .withColumn("own_nearby", F.sum("adverts").over(range_window("role", "board")))
        .withColumn("is_offered", is_candidate)
        .withColumns(
            {
                "match_count": F.sum("adverts").over(range_window("role"))
                - col("own_nearby"),
                "candidates": collect_list(candidate).over(range_window("role")),
            }
        )
        .filter(col("match_count") > 0)
        .withColumn("match", array_min(transform("candidates", with_distance))["other"])
    )


def _with_episode_no(
    role_days: DataFrame, role_cols: Sequence[str], max_gap_days: int
) -> DataFrame:
    """Add a 1-based ``episode_no`` per role, incremented at gaps longer than ``max_gap_days``."""
    role_window = Window.partitionBy(*role_cols).orderBy("day")
    gap = datediff("day", lag("day").over(role_window))
    long_gap_count = count_if(col("pause") > max_gap_days).over(role_window)
    return role_days.withColumn("pause", gap).withColumn(
        "episode_no", (long_gap_count + 1).cast("int")
    )
