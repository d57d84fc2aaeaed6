SELECT place_id, concat(town, city, village) AS locality FROM places
