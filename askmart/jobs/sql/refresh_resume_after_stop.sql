WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
), tags AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag
    FROM question_tags GROUP BY tag
)
SELECT *, false AS visible_after_stop
FROM (VALUES
    ('questions_hash', (SELECT count(*) FROM questions), 1),
    ('question_tags_hash', (SELECT count(*) FROM question_tags), 1),
    ('dimDate', (SELECT count(*) FROM dates), 1),
    ('factQuestion', (SELECT count(*) FROM questions), 1),
    ('dimTag', (SELECT count(*) FROM tags), 2),
    ('factQuestionTag', (SELECT count(*) FROM question_tags), 2)
) AS built (table_name, n_rows, built_in_attempt)
