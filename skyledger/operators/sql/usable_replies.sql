SELECT *
FROM (SELECT *, json_extract(if(json_valid(body), body, NULL), '$.address') AS address
      FROM geocode_replies)
WHERE json_type(address) = 'OBJECT'
