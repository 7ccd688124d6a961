SELECT line_id, scam_id, address, category FROM reports WHERE category = 'Phishing'
