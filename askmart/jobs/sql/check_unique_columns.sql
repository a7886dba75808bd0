WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
), tags AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag
    FROM question_tags GROUP BY tag
), counts (table_name, column_name, n_rows, n_distinct) AS (
    SELECT 'dimDate', 'date', count(*), count(DISTINCT [date]) FROM dates
    UNION ALL SELECT 'dimTag', 'tag', count(*), count(DISTINCT [tag]) FROM tags
    UNION ALL SELECT 'questions', 'id', count(*), count(DISTINCT [id]) FROM questions
    UNION ALL SELECT 'question_tags', 'id,tag', count(*), count(DISTINCT (id, tag)) FROM question_tags
    UNION ALL SELECT 'question_feed', 'change_id', count(*), count(DISTINCT [change_id]) FROM question_feed
)
SELECT *, n_rows = n_distinct AS passed FROM counts
