WITH shares AS (
    SELECT tag, score, answer_count, 1 / count(*) OVER (PARTITION BY id) AS share
    FROM questions
    LEFT JOIN (SELECT DISTINCT id, tag FROM question_tags WHERE tag IS NOT NULL) USING (id)
)
SELECT tag, count(*) AS n_questions, sum(share) AS allocated_questions,
       sum(share * score) AS allocated_score, sum(share * answer_count) AS allocated_answers
FROM shares GROUP BY tag
