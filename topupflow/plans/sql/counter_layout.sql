SELECT hash_key, field, value FROM counter_rows
