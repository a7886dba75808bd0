WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
), tags AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag
    FROM question_tags GROUP BY tag
), gaps AS (
    SELECT count(*) AS n, 2 * n - count(closed_date) - count(deletion_date) AS in_times,
           2 * n - count(owner_user_id) - count(answer_count) AS in_numbers
    FROM questions
)
SELECT 'raw/questions_hash' AS folder, 8 AS n_columns, n AS n_rows, in_times + in_numbers AS n_missing
FROM gaps
UNION ALL
SELECT 'raw/question_tags_hash', 3, count(*), count(*) - count(nullif(tag, '')) FROM question_tags
UNION ALL SELECT 'dimDate', 7, count(*), 0 FROM dates
UNION ALL SELECT 'dimTag', 2, count(*), count(*) - count(nullif(tag, '')) FROM tags
UNION ALL SELECT 'factQuestion', 12, n, 2 * in_times + in_numbers FROM gaps
UNION ALL SELECT 'factQuestionTag', 3, count(*), 0 FROM question_tags
