WITH uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
), sizes AS (
    SELECT tag, count(*) AS n_ids FROM uses GROUP BY tag
), links AS (
    SELECT a.tag, b.tag AS other, count(*) AS n_shared, sa.n_ids, sb.n_ids AS other_n_ids
    FROM uses a JOIN uses b ON a.id = b.id AND a.tag <> b.tag
    JOIN sizes sa ON sa.tag = a.tag JOIN sizes sb ON sb.tag = b.tag
    GROUP BY ALL
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY n_shared DESC, other))::INT AS related_rank,
       other AS related_tag, n_shared, n_shared / n_ids AS confidence,
       confidence / (other_n_ids / (SELECT count(DISTINCT id) FROM uses)) AS lift
FROM links QUALIFY related_rank <= 5
