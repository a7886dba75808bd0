WITH roles AS (
    SELECT unnest(['created', 'closed', 'deleted']) AS date_role,
           unnest([creation_date, closed_date, deletion_date])::DATE AS date
    FROM questions
)
SELECT date_role, year(date)::INT AS year, month(date)::INT AS month, count(*) AS n_questions,
       count(DISTINCT date) AS n_days
FROM roles GROUP BY ALL
