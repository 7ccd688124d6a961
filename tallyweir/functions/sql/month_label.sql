SELECT line_id, block_timestamp, strftime(utc_day, '%m %Y') AS month FROM transactions
