SELECT hour_key, list(struct_pack(province := province, success_rate := success_rate) ORDER BY rank) AS ranking
FROM top_ranked GROUP BY hour_key
