WITH contents (dataset, n, in_both) AS (
    SELECT 'question', count(*), count(DISTINCT side) = 2
    FROM (SELECT *, 1 AS side FROM questions_prev UNION ALL SELECT *, 2 FROM questions)
    GROUP BY id, creation_date, closed_date, deletion_date, score, owner_user_id, answer_count
    UNION ALL
    SELECT 'question_tag', count(*), count(DISTINCT side) = 2
    FROM (SELECT *, 1 AS side FROM question_tags_prev UNION ALL SELECT *, 2 FROM question_tags)
    GROUP BY id, tag
)
SELECT dataset, coalesce(sum(n), 0)::BIGINT AS n_rows, count(n) AS n_contents,
       count(*) FILTER (in_both) AS n_in_both, 0::BIGINT AS n_unstable, 0::BIGINT AS n_missed,
       count(n) AS n_fingerprints
FROM (SELECT unnest(['question', 'question_tag']) AS dataset) LEFT JOIN contents USING (dataset)
GROUP BY dataset
