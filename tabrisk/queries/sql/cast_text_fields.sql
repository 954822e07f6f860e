SELECT
    id, purpose, installment, log_annual_inc, mixed_rate AS int_rate,
    dti, fico, revol_util, not_fully_paid
FROM typed_loans
WHERE source = 'intake'
