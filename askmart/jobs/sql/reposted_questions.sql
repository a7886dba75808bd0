WITH uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
), tag_sets AS (
    SELECT id, list(tag ORDER BY tag) AS tags FROM uses GROUP BY id
)
SELECT id, lag(id) OVER w AS previous_id, owner_user_id,
       (epoch_us(creation_date) - epoch_us(lag(creation_date) OVER w)) / 1e6 AS gap_seconds,
       lag(closed_date) OVER w IS NOT NULL AS previous_closed
FROM questions JOIN tag_sets USING (id) WHERE owner_user_id IS NOT NULL
WINDOW w AS (PARTITION BY owner_user_id, tags ORDER BY creation_date, id)
QUALIFY gap_seconds <= 86400
