WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
)
SELECT tag, count(*) AS n_questions,
       count(*) FILTER (closed_date IS NULL AND deletion_date IS NULL) AS n_open,
       count(closed_date) AS n_closed, count(deletion_date) FILTER (closed_date IS NULL) AS n_deleted,
       count(*) FILTER (answer_count > 0) / nullif(count(answer_count), 0) AS answered_share,
       avg(score) AS mean_score, count(DISTINCT owner_user_id) AS n_owners
FROM tagged GROUP BY tag
