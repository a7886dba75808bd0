WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
), sound_keys AS (
    SELECT tag_id, max(tag) AS decoded, true AS is_sound
    FROM published_dim_tag GROUP BY tag_id HAVING count(DISTINCT [tag]) = 1
), date_rows (sign, content) AS (
    SELECT 1, (date, day(date), isodow(date) - 1, week(date), month(date), quarter(date), year(date))
    FROM dates
    UNION ALL SELECT -1, (date, day, weekday, week, month, quarter, year) FROM published_dim_date
), tag_rows (sign, content) AS (
    SELECT DISTINCT 1, (tag, true) FROM question_tags
    UNION ALL SELECT -1, (tag, is_sound) FROM published_dim_tag LEFT JOIN sound_keys USING (tag_id)
), fact_rows (sign, content) AS (
    SELECT 1, (id, creation_date, closed_date, deletion_date, score, owner_user_id, answer_count,
               creation_date::DATE, closed_date::DATE, deletion_date::DATE,
               CASE WHEN closed_date IS NOT NULL THEN 'Closed'
                    WHEN deletion_date IS NOT NULL THEN 'Deleted' ELSE 'Open' END)
    FROM questions
    UNION ALL
    SELECT -1, (id, creation_datetime, closed_datetime, deletion_datetime, score, owner_user_id,
                answer_count, creation_date, closed_date, deletion_date, status)
    FROM published_fact_question
), bridge_rows (sign, content) AS (
    SELECT 1, (id, tag, true) FROM question_tags
    UNION ALL
    SELECT -1, (question_id, decoded, is_sound)
    FROM published_fact_question_tag LEFT JOIN sound_keys USING (tag_id)
), balances (table_name, n, surplus) AS (
    SELECT unnest(['dimDate', 'dimTag', 'factQuestion', 'factQuestionTag']), 0, 0
    UNION ALL SELECT 'dimDate', count_if(sign = 1), sum(sign) FROM date_rows GROUP BY content
    UNION ALL SELECT 'dimTag', count_if(sign = 1), sum(sign) FROM tag_rows GROUP BY content
    UNION ALL SELECT 'factQuestion', count_if(sign = 1), sum(sign) FROM fact_rows GROUP BY content
    UNION ALL
    SELECT 'factQuestionTag', count_if(sign = 1), sum(sign) FROM bridge_rows GROUP BY content
)
SELECT table_name, sum(n)::BIGINT AS n_expected, sum(greatest(surplus, 0))::BIGINT AS n_missing,
       sum(greatest(-surplus, 0))::BIGINT AS n_unexpected, n_missing + n_unexpected = 0 AS passed
FROM balances GROUP BY table_name
