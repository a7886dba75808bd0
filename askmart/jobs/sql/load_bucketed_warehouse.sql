SELECT tag, count(q.id) AS n_questions
FROM question_tags t LEFT JOIN questions q ON q.id = t.id
GROUP BY tag
