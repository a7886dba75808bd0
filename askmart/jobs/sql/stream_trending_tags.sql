WITH counts AS (
    SELECT window_start, tag, count(DISTINCT change_id) AS n_added
    FROM (SELECT *, date_trunc('day', changed_at) - to_days(unnest([0, 1, 2, 3, 4, 5, 6])) AS window_start
          FROM tag_feed WHERE tag IS NOT NULL)
    GROUP BY ALL
)
SELECT window_start,
       (row_number() OVER (PARTITION BY window_start ORDER BY n_added DESC, tag))::INT AS tag_rank,
       tag, n_added
FROM counts QUALIFY tag_rank <= 10
