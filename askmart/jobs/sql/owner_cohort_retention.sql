WITH cohorts AS (
    SELECT owner_user_id, date_trunc('month', min(creation_date))::DATE AS cohort_month
    FROM questions WHERE owner_user_id IS NOT NULL GROUP BY owner_user_id
), sizes AS (
    SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, creation_date::DATE)::INT AS months_since,
       count(DISTINCT owner_user_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM questions JOIN cohorts USING (owner_user_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
