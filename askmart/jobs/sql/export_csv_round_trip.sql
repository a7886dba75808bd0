SELECT row_pos, id, nullif(tag, '') AS tag FROM question_tags
