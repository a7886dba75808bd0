WITH layouts (table_name, names) AS (
    VALUES ('questions', ['id', 'creation_date', 'closed_date', 'deletion_date', 'score',
                          'owner_user_id', 'answer_count']),
           ('question_tags', ['id', 'tag'])
), records (table_name, texts) AS (
    SELECT 'questions', [id::TEXT, creation_date::TEXT, closed_date::TEXT, deletion_date::TEXT,
                         score::TEXT, owner_user_id::TEXT, answer_count::TEXT]
    FROM questions
    UNION ALL SELECT 'question_tags', [id::TEXT, tag] FROM question_tags
), counts AS (
    SELECT table_name, column_name, v, count(*) FILTER (is_row) AS n
    FROM (SELECT table_name, unnest(names) AS column_name, unnest(texts) AS v, texts IS NOT NULL AS is_row
          FROM layouts LEFT JOIN records USING (table_name))
    GROUP BY ALL
)
SELECT table_name, column_name, sum(n)::BIGINT AS n_rows,
       coalesce(max(n) FILTER (v IS NULL), 0) AS n_null, count(v) AS n_distinct,
       count(v) FILTER (n = 1) AS n_once, coalesce(max(n) FILTER (v IS NOT NULL), 0) AS top_count
FROM counts GROUP BY ALL
