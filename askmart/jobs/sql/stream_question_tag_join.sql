SELECT q.change_id AS question_change_id, t.change_id AS tag_change_id, q.id,
       q.changed_at AS asked_at, t.tag, t.changed_at AS tagged_at
FROM (SELECT DISTINCT * FROM question_feed WHERE changed_at = creation_date) q
LEFT JOIN (SELECT DISTINCT * FROM tag_feed) t
    ON t.id = q.id AND t.changed_at BETWEEN q.changed_at AND q.changed_at + INTERVAL 1 HOUR
