WITH daily AS (
    SELECT CAST(creation_date AS DATE) AS date, count(*) AS n FROM questions GROUP BY 1
), calendar AS (
    SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM daily
), filled AS (
    SELECT date, coalesce(n, 0) AS n FROM calendar LEFT JOIN daily USING (date)
)
SELECT date, n AS n_questions,
       (lag(n, 7) OVER w + lag(n, 14) OVER w + lag(n, 21) OVER w + lag(n, 28) OVER w) / 4 AS expected,
       CASE WHEN n > 2 * expected THEN 'high' WHEN n < expected / 2 THEN 'low'
            WHEN expected IS NOT NULL THEN 'normal' END AS verdict
FROM filled WINDOW w AS (ORDER BY date)
