WITH latest AS (
    SELECT * FROM (SELECT * FROM question_feed UNION ALL BY NAME SELECT * FROM questions)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
)
SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month, count(*) AS n_questions,
       count(answer_count) AS n_with_answer_count, sum(answer_count)::BIGINT AS n_answers
FROM latest GROUP BY ALL
