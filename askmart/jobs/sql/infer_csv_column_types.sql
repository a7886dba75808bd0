WITH layout (header) AS (
    VALUES ('Id,CreationDate,ClosedDate,DeletionDate,Score,OwnerUserId,AnswerCount')
), fields AS (
    SELECT file_name, unnest(split(header, ',')) AS column_name,
           unnest(CASE WHEN len(split(line_text, ',')) = 7 AND line_text <> header
                       THEN split(line_text, ',') END) AS raw
    FROM question_lines, layout
), texts AS (
    SELECT *, nullif(nullif(regexp_replace(raw, '(?s)^"(.*)"$', '\1'), ''), 'NA') AS v FROM fields
)
SELECT file_name, column_name,
       CASE WHEN count(v) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(v, '-?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       count(v) AS n_values, count(raw) - count(v) AS n_missing
FROM texts GROUP BY file_name, column_name
