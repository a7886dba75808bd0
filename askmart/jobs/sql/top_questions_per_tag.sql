WITH tagged AS (
    SELECT *
    FROM (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) JOIN questions USING (id)
)
SELECT tag, (row_number() OVER (PARTITION BY tag ORDER BY score DESC, id))::INT AS question_rank,
       id, score, answer_count
FROM tagged WHERE deletion_date IS NULL
QUALIFY question_rank <= 5
