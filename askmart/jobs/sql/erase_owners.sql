WITH versions AS (
    SELECT *, (creation_date, closed_date, deletion_date, score, owner_user_id, answer_count) AS state
    FROM question_feed
    QUALIFY row_number() OVER (PARTITION BY id, changed_at ORDER BY change_id DESC) = 1
), stored (table_name, owner) AS (
    SELECT 'factQuestion', owner_user_id FROM questions
    UNION ALL
    SELECT 'question_history', owner_user_id FROM versions
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY changed_at)
    UNION ALL
    SELECT DISTINCT 'owner_summary', owner_user_id FROM questions WHERE owner_user_id IS NOT NULL
    UNION ALL
    SELECT 'owner_sessions', owner_user_id FROM questions WHERE owner_user_id IS NOT NULL
    WINDOW w AS (PARTITION BY owner_user_id ORDER BY creation_date)
    QUALIFY coalesce(epoch_us(creation_date) - epoch_us(lag(creation_date) OVER w) > 1800e6, true)
), marked AS (
    SELECT *, EXISTS (FROM erasure_requests WHERE owner_user_id = owner) AS is_erased FROM stored
)
SELECT table_name, CASE WHEN NOT is_erased THEN owner END AS owner_user_id, count(*) AS n_rows,
       count(*) FILTER (is_erased) AS n_erased
FROM marked
WHERE NOT is_erased OR table_name IN ('factQuestion', 'question_history')
GROUP BY ALL
