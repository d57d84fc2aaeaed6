SELECT forecast_site_code, latitude, longitude, count(reply_id) AS attempts,
       max(received_at) AS last_attempt_at,
       last(http_status ORDER BY received_at, reply_id) AS last_status, waiting_reports
FROM (
    SELECT forecast_site_code, latitude, longitude, count(DISTINCT report_id) AS waiting_reports
    FROM valid_reports
    ANTI JOIN usable_replies USING (forecast_site_code, latitude, longitude)
    GROUP BY ALL
)
LEFT JOIN geocode_replies USING (forecast_site_code, latitude, longitude)
GROUP BY ALL
