WITH dated AS (
    SELECT *, year(creation_date)::INT AS year, quarter(creation_date)::INT AS quarter,
           month(creation_date)::INT AS month,
           CASE WHEN closed_date IS NOT NULL THEN 'Closed'
                WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS state
    FROM questions
)
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS grain,
       year, quarter, month, coalesce(state, 'All') AS status, count(*) AS n_questions,
       count(DISTINCT owner_user_id) AS n_owners, sum(answer_count)::BIGINT AS n_answers,
       avg(score) AS mean_score
FROM dated GROUP BY ROLLUP (year, quarter, month), ROLLUP (state) HAVING count(*) > 0
