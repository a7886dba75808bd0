WITH caps (row_cap) AS (
    VALUES (1000000::BIGINT), (500)
), kept AS (
    SELECT * FROM caps JOIN (SELECT *, row_number() OVER (ORDER BY id) AS place FROM questions)
        ON place <= row_cap
), kept_tags AS (
    SELECT * FROM caps JOIN (SELECT *, row_number() OVER (ORDER BY row_pos) AS place FROM question_tags)
        ON place <= row_cap
), of_questions AS (
    SELECT row_cap, count(DISTINCT id) AS n_questions, max(id) AS last_id,
           count(DISTINCT CAST(moment AS DATE)) AS n_dates
    FROM (SELECT *, unnest([creation_date, closed_date, deletion_date]) AS moment FROM kept)
    GROUP BY row_cap
), of_tags AS (
    SELECT t.row_cap, count(*) AS n_tag_rows, max(row_pos) AS last_row_pos,
           count(DISTINCT [tag]) AS n_tags, count(*) - count(q.id) AS n_orphans
    FROM kept_tags t LEFT JOIN kept q ON q.row_cap = t.row_cap AND q.id = t.id
    GROUP BY t.row_cap
)
SELECT row_cap, coalesce(n_questions, 0) AS n_questions, coalesce(n_tag_rows, 0) AS n_tag_rows,
       last_id, last_row_pos, coalesce(n_dates, 0) AS n_dates, coalesce(n_tags, 0) AS n_tags,
       coalesce(n_orphans, 0) AS n_orphans
FROM caps LEFT JOIN of_questions USING (row_cap) LEFT JOIN of_tags USING (row_cap)
