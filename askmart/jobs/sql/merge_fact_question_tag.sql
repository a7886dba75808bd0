WITH members AS (
    SELECT tag, min(row_pos) FILTER (is_old) AS old_pos, min(row_pos) FILTER (NOT is_old) AS new_pos
    FROM (SELECT *, true AS is_old FROM question_tags_prev UNION ALL SELECT *, false FROM question_tags)
    GROUP BY tag
), tags AS (
    SELECT row_number() OVER (ORDER BY old_pos NULLS LAST, new_pos) - 1 AS tag_id, * FROM members
), copies AS (
    SELECT id, tag, row_number() OVER (PARTITION BY id, tag) AS copy_no FROM question_tags
), earlier AS (
    SELECT id, tag, count(*) AS n FROM question_tags_prev GROUP BY ALL
)
SELECT c.id AS question_id, t.tag_id, CASE WHEN c.copy_no <= e.n THEN 1 ELSE 2 END AS load_no
FROM copies c JOIN tags t ON t.tag IS NOT DISTINCT FROM c.tag
LEFT JOIN earlier e ON e.id = c.id AND e.tag IS NOT DISTINCT FROM c.tag
