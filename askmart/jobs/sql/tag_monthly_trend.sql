WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
), counts AS (
    SELECT tag, date_trunc('month', creation_date)::DATE AS month_start, count(*) AS n
    FROM tagged GROUP BY ALL
), totals AS (
    SELECT date_trunc('month', creation_date)::DATE AS month_start, count(*) AS n
    FROM questions GROUP BY ALL
)
SELECT c.tag, c.month_start, c.n AS n_questions, c.n / t.n AS share,
       c.n - coalesce(m.n, 0) AS change_on_month, c.n - coalesce(y.n, 0) AS change_on_year,
       (sum(c.n) OVER (PARTITION BY c.tag ORDER BY c.month_start))::BIGINT AS running_total
FROM counts c JOIN totals t ON t.month_start = c.month_start
LEFT JOIN counts m ON m.tag = c.tag AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN counts y ON y.tag = c.tag AND y.month_start = c.month_start - INTERVAL 12 MONTH
