SELECT place_id, nullif(concat(town, city, village), '') AS locality,
       nullif(coalesce(state_district, county), '') AS region, nullif(state, '') AS country,
       nullif(postcode, '') AS postcode
FROM places
