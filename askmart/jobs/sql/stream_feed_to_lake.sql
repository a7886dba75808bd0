SELECT DISTINCT change_id, id, changed_at, CAST(changed_at AS DATE) AS change_date, score,
       CASE WHEN arrived_at > change_date + INTERVAL 25 HOUR THEN 'late' ELSE 'on_time' END
           AS destination
FROM question_feed
