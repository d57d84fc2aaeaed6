WITH delays AS (
    SELECT region, obs_day,
           floor(date_diff('microsecond', hour_start, date_trunc('second', received_at)) // 1000000)
               ::BIGINT AS delay
    FROM readings
), ranked AS (
    SELECT *, 100 * count(*) OVER (PARTITION BY region, obs_day ORDER BY delay)
              >= 95 * count(*) OVER (PARTITION BY region, obs_day) AS covers_most
    FROM delays
)
SELECT region, obs_day, count(*) AS readings, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, count(*) FILTER (delay > 86400) AS over_day,
       min(delay) FILTER (covers_most) AS p95_delay_s, max(delay) AS max_delay_s
FROM ranked
GROUP BY ALL
