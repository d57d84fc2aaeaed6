SELECT column_name, number_value, text_value, count(*) AS estimated_cells
FROM feed_cells
WHERE NOT valid
GROUP BY column_name, number_value, text_value
QUALIFY 100 * count(*) >= sum(count(*)) OVER ()
