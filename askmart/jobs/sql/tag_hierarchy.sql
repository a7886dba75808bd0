WITH RECURSIVE uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
), sizes AS (
    SELECT tag, count(*) AS n_ids FROM uses GROUP BY tag
), links AS (
    SELECT a.tag, b.tag AS other, count(*) AS n_shared, sa.n_ids, sb.n_ids AS other_n_ids
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag
    JOIN sizes sa ON sa.tag = a.tag JOIN sizes sb ON sb.tag = b.tag
    GROUP BY ALL
), parents AS (
    SELECT tag, first(other ORDER BY n_shared DESC, other_n_ids, other) AS parent_tag
    FROM links WHERE other_n_ids > n_ids GROUP BY tag
), ancestors (tag, ancestor, steps) AS (
    SELECT tag, tag, 0 FROM sizes
    UNION ALL
    SELECT a.tag, p.parent_tag, a.steps + 1 FROM ancestors a JOIN parents p ON p.tag = a.ancestor
), above AS (
    SELECT tag, arg_max(ancestor, steps) AS root_tag, max(steps) AS depth FROM ancestors GROUP BY tag
), below AS (
    SELECT ancestor AS tag, count(*) - 1 AS n_descendants FROM ancestors GROUP BY ancestor
)
SELECT tag, n_ids, parent_tag, root_tag, depth, n_descendants
FROM sizes LEFT JOIN parents USING (tag) JOIN above USING (tag) JOIN below USING (tag)
