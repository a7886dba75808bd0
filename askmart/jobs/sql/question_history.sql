WITH versions AS (
    SELECT *, (creation_date, closed_date, deletion_date, score, owner_user_id, answer_count) AS state
    FROM question_feed
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), starts AS (
    SELECT * FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
)
SELECT id, (row_number() OVER w)::INT AS version_no, changed_at AS valid_from,
       lead(changed_at) OVER w AS valid_to, score, owner_user_id, answer_count,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed'
            WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status
FROM starts WINDOW w AS (PARTITION BY id ORDER BY changed_at)
