WITH RECURSIVE uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
), sizes AS (
    SELECT tag, count(*) AS n_ids FROM uses GROUP BY tag
), links AS (
    SELECT a.tag, b.tag AS other, count(*) AS n_shared, sa.n_ids, sb.n_ids AS other_n_ids
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag
    JOIN sizes sa ON sa.tag = a.tag JOIN sizes sb ON sb.tag = b.tag
    GROUP BY ALL
), strong AS (
    SELECT tag, other FROM links
    WHERE n_shared >= 2 AND n_shared * 20 >= n_ids + other_n_ids - n_shared
), reached (tag, origin) AS (
    SELECT tag, tag FROM sizes
    UNION
    SELECT s.other, r.origin FROM reached r JOIN strong s ON s.tag = r.tag WHERE r.origin < s.other
)
SELECT tag, min(origin) AS family, count(*) OVER (PARTITION BY min(origin)) AS family_size
FROM reached GROUP BY tag
