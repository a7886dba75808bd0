WITH layout (names) AS (
    VALUES (['id', 'score', 'owner_user_id', 'answer_count'])
), fields AS (
    SELECT is_old, unnest(names) AS column_name, unnest([id, score, owner_user_id, answer_count]) AS v
    FROM layout LEFT JOIN (
        SELECT *, true AS is_old FROM questions_prev UNION ALL SELECT *, false FROM questions) ON true
), shares AS (
    SELECT *,
           count(v) FILTER (is_old) OVER upto / nullif(count(v) FILTER (is_old) OVER whole, 0)
           - count(v) FILTER (NOT is_old) OVER upto / nullif(count(v) FILTER (NOT is_old) OVER whole, 0)
               AS gap
    FROM fields WINDOW whole AS (PARTITION BY column_name), upto AS (whole ORDER BY v)
)
SELECT column_name, count(v) FILTER (is_old) AS n_before, count(v) FILTER (NOT is_old) AS n_after,
       count(*) FILTER (is_old AND v IS NULL) AS nulls_before,
       count(*) FILTER (NOT is_old AND v IS NULL) AS nulls_after,
       avg(v) FILTER (is_old) AS mean_before, avg(v) FILTER (NOT is_old) AS mean_after,
       max(abs(gap)) AS distance
FROM shares GROUP BY column_name
