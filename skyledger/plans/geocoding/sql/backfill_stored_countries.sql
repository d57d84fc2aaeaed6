SELECT r.region, coalesce(r.country, elected) AS country,
       CASE WHEN r.country IS NOT NULL THEN 'lookup'
            WHEN elected IS NOT NULL THEN 'geocoded'
            ELSE 'unknown' END AS origin,
       coalesce(votes, 0) AS votes, stored_rows
FROM (SELECT region, country, count(*) AS stored_rows FROM curated_rows GROUP BY ALL) r
LEFT JOIN (
    SELECT region, sum(ballots)::BIGINT AS votes,
           if(region <> '' AND 2 * max(ballots) > sum(ballots), arg_max(state, ballots), NULL)
               AS elected
    FROM (
        SELECT region, state, count(*) AS ballots
        FROM (SELECT DISTINCT region, forecast_site_code, latitude, longitude FROM curated_rows)
        JOIN reply_parts USING (forecast_site_code, latitude, longitude)
        WHERE state <> ''
        GROUP BY ALL
    )
    GROUP BY region
) p ON p.region IS NOT DISTINCT FROM r.region
