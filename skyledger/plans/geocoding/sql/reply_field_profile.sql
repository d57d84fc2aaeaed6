SELECT field_name, count(*) AS replies, count(nullif(field_value, '')) AS filled_replies,
       count(DISTINCT nullif(field_value, '')) AS distinct_values,
       filled_replies / (SELECT count(*) FROM usable_replies) AS filled_share
FROM reply_fields
GROUP BY field_name
