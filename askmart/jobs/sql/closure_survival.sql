WITH watched AS (
    SELECT creation_date, closed_date IS NOT DISTINCT FROM ended AS was_closed,
           ended::DATE - creation_date::DATE AS age_days
    FROM (SELECT *, coalesce(least(closed_date, deletion_date),
                             max(greatest(creation_date, closed_date, deletion_date)) OVER ()) AS ended
          FROM questions)
    WHERE ended >= creation_date
), ages AS (
    SELECT year(creation_date)::INT AS year, age_days::INT AS age_days,
           sum(count(*)) OVER (PARTITION BY year ORDER BY age_days DESC)::BIGINT AS n_at_risk,
           count(*) FILTER (was_closed) AS n_closed
    FROM watched GROUP BY year, watched.age_days
)
SELECT *, 1 - product(1 - n_closed / n_at_risk) OVER (PARTITION BY year ORDER BY age_days)
              AS closed_share
FROM ages WHERE n_closed > 0
