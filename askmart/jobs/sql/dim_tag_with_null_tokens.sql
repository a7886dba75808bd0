WITH cleaned AS (
    SELECT row_pos, CASE WHEN tag NOT IN (
        '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
        '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN tag END AS tag
    FROM question_tags
)
SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag, count(*) AS n_rows
FROM cleaned GROUP BY tag
