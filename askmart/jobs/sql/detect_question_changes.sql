WITH compared AS (
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'insert' WHEN b.id IS NULL THEN 'delete' ELSE 'update' END
               AS change_type,
           concat_ws(',',
               CASE WHEN a.creation_date IS DISTINCT FROM b.creation_date THEN 'creation_date' END,
               CASE WHEN a.closed_date IS DISTINCT FROM b.closed_date THEN 'closed_date' END,
               CASE WHEN a.deletion_date IS DISTINCT FROM b.deletion_date THEN 'deletion_date' END,
               CASE WHEN a.score IS DISTINCT FROM b.score THEN 'score' END,
               CASE WHEN a.owner_user_id IS DISTINCT FROM b.owner_user_id THEN 'owner_user_id' END,
               CASE WHEN a.answer_count IS DISTINCT FROM b.answer_count THEN 'answer_count' END
           ) AS differing,
           CASE WHEN a.closed_date IS NOT NULL THEN 'Closed' WHEN a.deletion_date IS NOT NULL THEN 'Deleted'
                WHEN a.id IS NOT NULL THEN 'Open' END AS old_status,
           CASE WHEN b.closed_date IS NOT NULL THEN 'Closed' WHEN b.deletion_date IS NOT NULL THEN 'Deleted'
                WHEN b.id IS NOT NULL THEN 'Open' END AS new_status
    FROM questions_prev a FULL JOIN questions b ON a.id = b.id
)
SELECT id, change_type, CASE WHEN change_type = 'update' THEN differing END AS changed_columns,
       old_status, new_status
FROM compared WHERE differing <> ''
