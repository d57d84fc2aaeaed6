WITH averages AS (
    SELECT batch_id, observation_date, region, site_name, count(*) AS n,
           sum(round(screen_temperature * 1e6)::BIGINT) AS total,
           sign(total) * ((2 * abs(total) + n * 10000) // (n * 20000)) / 100
               AS daily_average_temperature
    FROM curated_batches
    WHERE screen_temperature IS NOT NULL
    GROUP BY batch_id, observation_date, region, site_name
), winners AS (
    SELECT * EXCLUDE (n, total)
    FROM averages
    QUALIFY row_number() OVER (
        PARTITION BY batch_id
        ORDER BY daily_average_temperature DESC, observation_date, region NULLS LAST, site_name) = 1
)
SELECT s.batch_id, status,
       (SELECT count(*) FROM curated_batches c WHERE c.batch_id = s.batch_id) AS stored_rows,
       w.* EXCLUDE (batch_id)
FROM batch_statuses s
LEFT JOIN winners w ON w.batch_id = s.batch_id
