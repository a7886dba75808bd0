WITH tags AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag
    FROM question_tags GROUP BY tag
), earlier AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag, count(*) AS n
    FROM question_tags_prev GROUP BY tag
)
SELECT coalesce(e.tag, t.tag) AS tag, e.tag_id AS old_tag_id, t.tag_id AS new_tag_id,
       coalesce(e.n, 0) AS n_old_rows
FROM earlier e FULL JOIN tags t ON e.tag IS NOT DISTINCT FROM t.tag
WHERE e.tag_id IS DISTINCT FROM t.tag_id
