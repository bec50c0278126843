SELECT * EXCLUDE (id) FROM regions QUALIFY id = max(id) OVER (PARTITION BY state)
