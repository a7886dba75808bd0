SELECT id, tag, count(*) FILTER (is_old) AS n_before, count(*) FILTER (NOT is_old) AS n_after,
       CASE WHEN n_before = 0 THEN 'added' WHEN n_after = 0 THEN 'removed' ELSE 'recounted' END
           AS change_type
FROM (SELECT *, true AS is_old FROM question_tags_prev UNION ALL SELECT *, false FROM question_tags)
GROUP BY id, tag HAVING n_before <> n_after
