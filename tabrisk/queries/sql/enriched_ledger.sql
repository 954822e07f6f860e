SELECT * FROM enriched_ledger
