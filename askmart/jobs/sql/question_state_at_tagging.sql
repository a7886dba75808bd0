WITH states AS (
    SELECT *,
           CASE WHEN closed_date IS NOT NULL THEN 'Closed'
                WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status
    FROM (SELECT *, 'feed' AS origin FROM question_feed
          UNION ALL BY NAME SELECT *, 'extract' AS origin, '-infinity'::TIMESTAMPTZ AS changed_at FROM questions)
)
SELECT t.change_id, t.id, t.tag, t.changed_at AS tagged_at, coalesce(s.origin, 'none') AS found_in,
       s.score, s.answer_count, s.status
FROM tag_feed t LEFT JOIN states s ON s.id = t.id AND s.changed_at <= t.changed_at
QUALIFY row_number() OVER (PARTITION BY t.change_id ORDER BY s.changed_at DESC, s.change_id DESC) = 1
