WITH moments AS (
    SELECT id, unnest(['created', 'closed', 'deleted']) AS event, unnest([1, 2, 3]) AS tie_break,
           unnest([creation_date, closed_date, deletion_date]) AS event_time
    FROM questions
)
SELECT id, event, event_time, CAST(event_time AS DATE) AS event_date,
       (row_number() OVER w)::INT AS event_no,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) / 1e6 AS seconds_since_previous
FROM moments WHERE event_time IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY event_time, tie_break)
