SELECT province_code, province FROM dim
