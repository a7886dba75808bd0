WITH states AS (
    SELECT DISTINCT change_id, id, changed_at,
           CASE WHEN closed_date IS NOT NULL THEN 'Closed'
                WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status
    FROM (SELECT * FROM question_feed UNION ALL BY NAME SELECT * FROM questions)
)
SELECT change_id, id, changed_at,
       lag(status, 1, 'Open') OVER (PARTITION BY id ORDER BY changed_at NULLS FIRST, change_id)
           AS old_status,
       status AS new_status
FROM states QUALIFY change_id IS NOT NULL AND old_status <> new_status
