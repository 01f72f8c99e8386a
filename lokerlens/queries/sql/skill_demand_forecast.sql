WITH trend AS (
    SELECT
        *,
        (
            SELECT date_trunc('week', make_timestamp(max(epoch_us(collected_at))))::DATE
            FROM raw_postings
        ) AS origin
    FROM ${skill_demand_trend}
), points AS (
    SELECT *, (week_start - origin) // 7 AS x FROM trend
), sums AS (
    SELECT
        skill,
        origin,
        sum(week_postings) AS w,
        sum(week_postings * x) AS wx,
        sum(week_postings * x * x) AS wxx,
        sum(holders) AS wy,
        sum(holders * x) AS wxy,
        coalesce((w * wxy - wx * wy) / nullif(w * wxx - wx * wx, 0), 0) AS slope
    FROM points
    GROUP BY skill, origin
)
SELECT
    skill,
    weeks_ahead,
    origin + 7 * weeks_ahead AS week_start,
    least(greatest(wy / w + slope * (weeks_ahead - wx / w), 0), 1) AS forecast_share
FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks_ahead FROM sums)
