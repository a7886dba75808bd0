WITH listed (table_name, column_name, refers_to) AS (
    VALUES ('factQuestion', 'creation_date', 'dimDate'), ('factQuestion', 'closed_date', 'dimDate'),
           ('factQuestion', 'deletion_date', 'dimDate'), ('factQuestionTag', 'tag_id', 'dimTag'),
           ('factQuestionTag', 'question_id', 'factQuestion')
), used (column_name, key, n) AS (
    SELECT 'creation_date', creation_date::TEXT, 1 FROM published_fact_question
    UNION ALL SELECT 'closed_date', closed_date::TEXT, 1
    FROM published_fact_question WHERE closed_date IS NOT NULL
    UNION ALL SELECT 'deletion_date', deletion_date::TEXT, 1
    FROM published_fact_question WHERE deletion_date IS NOT NULL
    UNION ALL SELECT 'tag_id', tag_id::TEXT, 1 FROM published_fact_question_tag
    UNION ALL SELECT 'question_id', question_id::TEXT, 1 FROM published_fact_question_tag
), known (refers_to, key, is_known) AS (
    SELECT 'dimDate', date::TEXT, true FROM published_dim_date
    UNION SELECT 'dimTag', tag_id::TEXT, true FROM published_dim_tag
    UNION SELECT 'factQuestion', id::TEXT, true FROM published_fact_question
)
SELECT table_name, column_name, refers_to, count(n) AS n_references,
       count(n) FILTER (is_known IS NULL) AS n_dangling,
       count(DISTINCT [key]) FILTER (n = 1 AND is_known IS NULL) AS n_unknown_keys
FROM listed LEFT JOIN used USING (column_name) LEFT JOIN known USING (refers_to, key)
GROUP BY ALL
