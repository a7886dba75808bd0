WITH layouts (table_name, names) AS (
    VALUES ('dimDate', ['Date', 'Day', 'Weekday', 'Week', 'Month', 'Quarter', 'Year']),
           ('dimTag', ['TagID', 'Tag']),
           ('factQuestion', ['ID', 'OwnerUserID', 'Score', 'AnswerCount', 'Status',
                             'CreationDateTime', 'CreationDate', 'ClosedDateTime', 'ClosedDate',
                             'DeletionDateTime', 'DeletionDate', 'Hash_key']),
           ('factQuestionTag', ['QuestionID', 'TagID', 'Hash_key'])
)
SELECT 'columns' AS report, table_name || '.' || unnest(names) AS label,
       NULL::BIGINT AS n_questions, NULL::BIGINT AS n_with_answer_count
FROM layouts
UNION ALL
SELECT 'monthly', strftime(creation_date, '%Y-%m'), count(*), count(answer_count)
FROM questions GROUP BY 2
UNION ALL
SELECT 'tags', nullif(tag, ''), count(q.id), NULL
FROM question_tags t LEFT JOIN questions q ON q.id = t.id GROUP BY 2
