WITH versions AS (
    SELECT *, changed_at::DATE AS since FROM question_feed
    UNION ALL BY NAME SELECT *, DATE '-infinity' AS since FROM questions
), at_midnight AS (
    SELECT snapshot_date, versions.*
    FROM (SELECT DISTINCT changed_at::DATE AS snapshot_date FROM question_feed)
    JOIN versions ON since <= snapshot_date
    QUALIFY row_number() OVER (PARTITION BY snapshot_date, id
                               ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT snapshot_date,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed'
            WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status,
       count(*) AS n_questions, sum(score)::BIGINT AS total_score,
       coalesce(sum(answer_count), 0)::BIGINT AS n_answers
FROM at_midnight GROUP BY ALL
