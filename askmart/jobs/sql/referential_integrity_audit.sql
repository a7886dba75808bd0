SELECT id, CASE WHEN count(row_pos) = 0 THEN 'untagged' ELSE 'orphan_tags' END AS problem,
       count(row_pos) AS n_tag_rows, id IN (SELECT id FROM questions_prev) AS in_previous_extract
FROM (SELECT * FROM questions FULL JOIN question_tags USING (id))
WHERE row_pos IS NULL OR creation_date IS NULL
GROUP BY id
