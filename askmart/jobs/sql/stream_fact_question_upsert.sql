WITH latest AS (
    SELECT * FROM (SELECT * FROM question_feed UNION ALL BY NAME SELECT * FROM questions)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT id, creation_date AS creation_datetime, score, owner_user_id, answer_count,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed'
            WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status,
       change_id AS last_change_id
FROM latest
