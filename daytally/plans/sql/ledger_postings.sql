SELECT row_id, business_date, store, amount AS ledger_amount FROM postings
