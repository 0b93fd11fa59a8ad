SELECT * REPLACE (lower(trim(action)) AS action) FROM rate_decisions WHERE lower(trim(action)) IN ('accept', 'override', 'ignore')
