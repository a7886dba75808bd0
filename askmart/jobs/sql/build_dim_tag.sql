SELECT row_number() OVER (ORDER BY min(row_pos)) - 1 AS tag_id, tag FROM question_tags GROUP BY tag
