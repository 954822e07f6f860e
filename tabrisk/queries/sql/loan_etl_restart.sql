SELECT *, if(purpose IN ('educational', 'small_business'), num_loans, 0) AS risk_rows
FROM rates_by_purpose
