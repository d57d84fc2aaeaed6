SELECT place_id, town, NULL::VARCHAR AS suburb FROM places
