WITH asked AS (
    SELECT *, true AS is_old FROM questions_prev UNION ALL SELECT *, false FROM questions
), tag_rows AS (
    SELECT *, true AS is_old FROM question_tags_prev UNION ALL SELECT *, false FROM question_tags
), dates AS (
    SELECT DISTINCT is_old, CAST(moment AS DATE)
    FROM (SELECT is_old, unnest([creation_date, closed_date, deletion_date]) AS moment FROM asked)
    WHERE moment IS NOT NULL
), sizes (table_name, n_old, n_both) AS (
    SELECT 'dimDate', count(*) FILTER (is_old), count(*) FROM dates
    UNION ALL
    SELECT 'dimTag', count(*) FILTER (is_old), count(*) FROM (SELECT DISTINCT is_old, tag FROM tag_rows)
    UNION ALL SELECT 'factQuestion', count(*) FILTER (is_old), count(*) FROM asked
    UNION ALL SELECT 'factQuestionTag', count(*) FILTER (is_old), count(*) FROM tag_rows
)
SELECT 1 AS load_no, table_name, n_old AS n_loaded, n_old AS n_rows FROM sizes
UNION ALL SELECT 2, table_name, n_both - n_old, n_both FROM sizes
UNION ALL SELECT 3, table_name, n_both - n_old, n_both - n_old FROM sizes
