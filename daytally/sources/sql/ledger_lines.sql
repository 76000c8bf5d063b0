SELECT *, read_time(entry_date) AS ts, ts::DATE AS business_date FROM ledger_entries
