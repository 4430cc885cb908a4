SELECT 'topup-events' AS topic, "partition", "offset", "timestamp", value FROM positions
