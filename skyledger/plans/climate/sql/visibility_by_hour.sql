SELECT region, observation_time, count(*) FILTER (visibility < 1000) AS very_poor,
       count(*) FILTER (visibility BETWEEN 1000 AND 3999) AS poor,
       count(*) FILTER (visibility BETWEEN 4000 AND 9999) AS moderate,
       count(*) FILTER (visibility BETWEEN 10000 AND 19999) AS good,
       count(*) FILTER (visibility BETWEEN 20000 AND 39999) AS very_good,
       count(*) FILTER (visibility >= 40000) AS excellent,
       count(*) FILTER (visibility IS NULL) AS not_measured
FROM station_hours
GROUP BY ALL
