SELECT year(creation_date)::INT AS year, month(creation_date)::INT AS month, count(*) AS n_questions,
       count(answer_count) AS n_with_answer_count, sum(answer_count)::BIGINT AS n_answers
FROM questions GROUP BY ALL
