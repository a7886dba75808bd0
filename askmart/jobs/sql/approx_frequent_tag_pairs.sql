WITH uses AS (
    SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS approx_count,
       (sum(count(*)) OVER ())::BIGINT AS n_total
FROM uses a JOIN uses b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag QUALIFY approx_count * 1000 >= n_total
