WITH contents AS (
    SELECT * EXCLUDE (is_old), bool_or(is_old) AS in_old, bool_or(NOT is_old) AS in_new
    FROM (SELECT *, true AS is_old FROM questions_prev UNION ALL SELECT *, false FROM questions)
    GROUP BY ALL
)
SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month,
       CASE WHEN NOT bool_or(in_old) THEN 'added' WHEN NOT bool_or(in_new) THEN 'dropped'
            WHEN bool_and(in_old AND in_new) THEN 'kept' ELSE 'rewritten' END AS outcome,
       count(*) FILTER (in_old) AS rows_before, count(*) FILTER (in_new) AS rows_after,
       coalesce(sum(score) FILTER (in_new), 0)::BIGINT AS score_after
FROM contents GROUP BY 1, 2
