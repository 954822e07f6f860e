SELECT id, purpose, installment, log_annual_inc, int_rate, dti, fico, revol_util, not_fully_paid
FROM loans
WHERE id IS NOT NULL AND purpose IS NOT NULL AND not_fully_paid IS NOT NULL
    AND NOT isnan(installment) AND NOT isnan(int_rate)
