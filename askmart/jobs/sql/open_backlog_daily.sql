WITH spans AS (
    SELECT CAST(creation_date AS DATE) AS opened,
           CASE WHEN coalesce(closed_date, deletion_date) IS NOT NULL
                THEN greatest(opened, CAST(least(closed_date, deletion_date) AS DATE)) END AS ended,
           count(*) AS n
    FROM questions GROUP BY ALL
), dates AS (
    SELECT opened AS date FROM spans UNION SELECT ended FROM spans WHERE ended IS NOT NULL
)
SELECT date, sum(if(opened = date, n, 0))::BIGINT AS n_opened,
       sum(if(ended = date, n, 0))::BIGINT AS n_ended, sum(if(ended <= date, 0, n))::BIGINT AS n_open
FROM dates JOIN spans ON opened <= date
GROUP BY date
