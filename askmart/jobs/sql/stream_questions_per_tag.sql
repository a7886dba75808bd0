SELECT tag, count(q.id) AS n_questions,
       count(q.id) FILTER (closed_date IS NULL AND deletion_date IS NULL) AS n_open,
       count(*) - count(q.id) AS n_orphans
FROM question_tags t LEFT JOIN questions q ON q.id = t.id
GROUP BY tag
