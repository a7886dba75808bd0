WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
), ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY year ORDER BY n DESC, tag))::INT AS place
    FROM (SELECT year(creation_date)::INT AS year, tag, count(*) AS n FROM tagged GROUP BY ALL)
)
SELECT r.year, r.place AS tag_rank, r.tag, r.n AS n_questions, p.place AS previous_rank
FROM ranked r LEFT JOIN ranked p ON p.tag = r.tag AND p.year = r.year - 1
WHERE r.place <= 10
