SELECT * FROM locations WHERE station IS NOT NULL QUALIFY location_id = max(location_id) OVER (PARTITION BY station)
