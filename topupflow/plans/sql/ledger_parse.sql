SELECT group_id, topic, "partition", next_offset FROM ledger_entries
