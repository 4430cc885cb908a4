SELECT hour_key, rank, province, orders, success_rate FROM top_ranked
