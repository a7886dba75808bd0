SELECT year(creation_date)::INT AS year, (isodow(creation_date) - 1)::INT AS weekday,
       CASE WHEN closed_date IS NOT NULL THEN 'Closed'
            WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END AS status,
       count(DISTINCT q.id) AS n_questions, count(t.id) AS n_tag_rows, count(DISTINCT tag) AS n_tags
FROM questions q LEFT JOIN question_tags t ON t.id = q.id
GROUP BY ALL
