SELECT * FROM site_days
