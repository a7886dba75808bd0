WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
), waits AS (
    SELECT tag, (epoch_us(closed_date) - epoch_us(creation_date)) / 3.6e9 AS wait
    FROM tagged WHERE closed_date >= creation_date
)
SELECT tag, count(*) AS n_closed, count(*) FILTER (wait <= 24) AS n_within_day,
       quantile_cont(wait, 0.5) AS median_hours, quantile_cont(wait, 0.9) AS p90_hours
FROM waits GROUP BY tag
