SELECT * EXCLUDE (delivered_at) FROM reports
