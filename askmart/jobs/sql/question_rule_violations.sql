SELECT id, 'closed_before_created' AS rule_name FROM questions WHERE closed_date < creation_date
UNION SELECT id, 'deleted_before_created' FROM questions WHERE deletion_date < creation_date
UNION SELECT id, 'closed_after_deleted' FROM questions WHERE closed_date > deletion_date
UNION SELECT id, 'negative_answer_count' FROM questions WHERE answer_count < 0
UNION
SELECT id, 'repeated_tag' FROM question_tags SEMI JOIN questions USING (id)
GROUP BY id, tag HAVING count(tag) > 1
UNION
SELECT id, 'missing_tag' FROM question_tags SEMI JOIN questions USING (id)
WHERE coalesce(tag, '') = ''
