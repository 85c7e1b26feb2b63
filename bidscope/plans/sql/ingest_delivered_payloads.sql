SELECT DISTINCT * FROM delivered_payloads
