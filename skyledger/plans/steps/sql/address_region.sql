SELECT place_id, coalesce(state_district, county, '') AS region FROM places
