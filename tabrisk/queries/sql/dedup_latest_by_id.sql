SELECT * FROM latest_loans
