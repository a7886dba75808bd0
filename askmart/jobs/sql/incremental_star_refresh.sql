WITH dates AS (
    SELECT CAST(moment AS DATE), bool_and(is_new) AS is_new
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment, is_new
          FROM (SELECT *, false AS is_new FROM questions_prev UNION ALL SELECT *, true FROM questions))
    WHERE moment IS NOT NULL GROUP BY 1
), tag_rows AS (
    SELECT id, tag, -1 AS sign FROM question_tags_prev UNION ALL SELECT id, tag, 1 FROM question_tags
), tags AS (
    SELECT tag, min(sign) = 1 AS is_new FROM tag_rows GROUP BY tag
), pairs AS (
    SELECT sum(sign) AS gain FROM tag_rows GROUP BY id, tag
), unseen AS (
    SELECT * FROM questions EXCEPT SELECT * FROM questions_prev
)
SELECT 'dimDate' AS table_name, count(*) FILTER (is_new) AS n_inserted, 0 AS n_updated,
       0 AS n_deleted, count(*) AS n_rows
FROM dates
UNION ALL SELECT 'dimTag', count(*) FILTER (is_new), 0, 0, count(*) FROM tags
UNION ALL
SELECT 'factQuestion',
       (SELECT count(*) FROM unseen ANTI JOIN questions_prev USING (id)),
       (SELECT count(*) FROM unseen SEMI JOIN questions_prev USING (id)),
       (SELECT count(*) FROM questions_prev ANTI JOIN questions USING (id)),
       (SELECT count(*) FROM questions)
UNION ALL
SELECT 'factQuestionTag', coalesce(sum(greatest(gain, 0)), 0)::BIGINT, 0,
       coalesce(sum(greatest(-gain, 0)), 0)::BIGINT, (SELECT count(*) FROM question_tags)
FROM pairs
