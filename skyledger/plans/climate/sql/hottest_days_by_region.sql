SELECT date_trunc('month', observation_date)::DATE AS obs_month,
       rank() OVER (PARTITION BY region, obs_month ORDER BY daily_average_temperature DESC)::INT
           AS heat_rank,
       *
FROM daily_averages
WHERE daily_average_temperature IS NOT NULL
QUALIFY heat_rank <= 3
