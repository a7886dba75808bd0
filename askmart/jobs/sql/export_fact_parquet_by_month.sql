SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month, count(*) AS n_rows,
       min(creation_date) AS first_created, max(creation_date) AS last_created,
       sum(score)::BIGINT AS total_score, count(*) - count(owner_user_id) AS n_without_owner,
       count(*) FILTER (closed_date IS NULL AND deletion_date IS NULL) AS n_open
FROM questions GROUP BY ALL
