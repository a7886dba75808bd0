WITH dates AS (
    SELECT DISTINCT CAST(moment AS DATE) AS date
    FROM (SELECT unnest([creation_date, closed_date, deletion_date]) AS moment FROM questions)
    WHERE moment IS NOT NULL
)
SELECT date, day(date)::INT AS day, (isodow(date) - 1)::INT AS weekday, week(date)::INT AS week,
       month(date)::INT AS month, quarter(date)::INT AS quarter, year(date)::INT AS year
FROM dates
