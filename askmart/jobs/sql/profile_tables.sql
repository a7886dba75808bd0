WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
), tags AS (
    SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag
    FROM question_tags GROUP BY tag
), bridge AS (
    SELECT r.id AS question_id, t.tag_id
    FROM question_tags r JOIN tags t ON r.tag IS NOT DISTINCT FROM t.tag
), layouts (table_name, names) AS (
    VALUES ('questions', ['id', 'score', 'owner_user_id', 'answer_count']),
           ('factQuestion', ['id', 'score', 'owner_user_id', 'answer_count']),
           ('question_tags', ['id']),
           ('dimDate', ['day', 'weekday', 'week', 'month', 'quarter', 'year']),
           ('dimTag', ['tag_id']),
           ('factQuestionTag', ['question_id', 'tag_id'])
), records (table_name, numbers) AS (
    SELECT 'questions', [id, score, owner_user_id, answer_count] FROM questions
    UNION ALL SELECT 'factQuestion', [id, score, owner_user_id, answer_count] FROM questions
    UNION ALL SELECT 'question_tags', [id] FROM question_tags
    UNION ALL
    SELECT 'dimDate', [day(date), isodow(date) - 1, week(date), month(date), quarter(date), year(date)]
    FROM dates
    UNION ALL SELECT 'dimTag', [tag_id] FROM tags
    UNION ALL SELECT 'factQuestionTag', [question_id, tag_id] FROM bridge
), fields AS (
    SELECT table_name, unnest(names) AS column_name, unnest(numbers)::DOUBLE AS v
    FROM layouts LEFT JOIN records USING (table_name)
)
SELECT table_name, column_name, count(v) AS n_values, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM fields GROUP BY ALL
