WITH lists AS (
    SELECT id, list(tag ORDER BY place) AS listed
    FROM (SELECT id, tag, min(row_pos) AS place FROM question_tags WHERE tag IS NOT NULL GROUP BY ALL)
    GROUP BY id
)
SELECT id, CAST(creation_date AS DATE) AS creation_date, score,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed'
            WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status,
       coalesce(listed, []) AS tags, coalesce(len(listed), 0)::INT AS n_tags
FROM questions LEFT JOIN lists USING (id)
