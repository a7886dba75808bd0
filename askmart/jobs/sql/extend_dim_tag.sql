WITH members AS (
    SELECT tag, min(row_pos) FILTER (is_old) AS old_pos, min(row_pos) FILTER (NOT is_old) AS new_pos
    FROM (SELECT *, true AS is_old FROM question_tags_prev UNION ALL SELECT *, false FROM question_tags)
    GROUP BY tag
), tags AS (
    SELECT row_number() OVER (ORDER BY old_pos NULLS LAST, new_pos) - 1 AS tag_id, * FROM members
)
SELECT tag_id, tag,
       CASE WHEN old_pos IS NULL THEN 'new' WHEN new_pos IS NULL THEN 'retired' ELSE 'kept' END
           AS presence
FROM tags
