WITH RECURSIVE uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
), total AS (
    SELECT count(DISTINCT id) AS n FROM uses
), subsets (id, tags) AS (
    SELECT id, [tag] FROM uses
    UNION ALL
    SELECT s.id, list_append(s.tags, u.tag)
    FROM subsets s JOIN uses u ON u.id = s.id AND u.tag > s.tags[-1] WHERE len(s.tags) < 5
)
SELECT tags, len(tags)::INT AS set_size, count(*) AS n_ids, count(*) / (SELECT n FROM total) AS support
FROM subsets WHERE len(tags) >= 2
GROUP BY tags HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT n FROM total)
