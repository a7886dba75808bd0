WITH changes AS (
    SELECT change_id, id, changed_at, arrived_at, CAST(changed_at AS DATE) AS change_date, count(*) AS n
    FROM question_feed GROUP BY ALL
), marked AS (
    SELECT *, EXISTS (SELECT 1 FROM changes o WHERE o.id = c.id AND o.changed_at > c.changed_at
                                                AND o.arrived_at < c.arrived_at) AS overtaken
    FROM changes c
)
SELECT change_date, sum(n)::BIGINT AS n_deliveries, count(*) AS n_changes,
       count(*) FILTER (arrived_at > change_date + INTERVAL 25 HOUR) AS n_missed_run,
       count(*) FILTER (overtaken) AS n_overtaken,
       max(epoch_us(arrived_at) - epoch_us(changed_at)) / 1e6 AS max_delay_seconds
FROM marked GROUP BY change_date
