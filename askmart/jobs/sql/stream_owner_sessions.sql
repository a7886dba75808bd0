WITH paused AS (
    SELECT *, epoch_us(creation_date) - epoch_us(lag(creation_date) OVER w) > 1800e6 AS is_start
    FROM questions WHERE owner_user_id IS NOT NULL
    WINDOW w AS (PARTITION BY owner_user_id ORDER BY creation_date, id)
), numbered AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY owner_user_id ORDER BY creation_date, id)
                  AS session_no
    FROM paused
)
SELECT owner_user_id, min(creation_date) AS first_asked, max(creation_date) AS last_asked,
       count(*) AS n_questions, count(closed_date) AS n_closed
FROM numbered GROUP BY owner_user_id, session_no
