WITH fields AS (
    SELECT line_pos,
           regexp_extract(line_text, '^(-?[0-9]+|"-?[0-9]+"),([^,"]*|"(?:[^"]|"")*")$', ['id', 'tag']) AS f
    FROM tag_lines
)
SELECT line_pos, TRY_CAST(trim(f.id, '"') AS BIGINT) AS id,
       nullif(CASE WHEN f.tag LIKE '"%' THEN replace(f.tag[2:-2], '""', '"') ELSE f.tag END, '') AS tag
FROM fields WHERE id IS NOT NULL
