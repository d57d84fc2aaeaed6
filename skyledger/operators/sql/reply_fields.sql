-- One row per usable reply and address key; of a repeated key the last.
SELECT reply_id, field.key AS field_name, arg_max_null(field.value ->> '$', field.id) AS field_value
FROM usable_replies, json_each(address) AS field
GROUP BY ALL
