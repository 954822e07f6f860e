SELECT
    id,
    purpose,
    if(NOT isnan(l.installment), l.installment, 300) AS installment,
    if(NOT isnan(l.log_annual_inc), l.log_annual_inc, 11) AS log_annual_inc,
    if(NOT isnan(l.int_rate), l.int_rate, 0.12) AS int_rate,
    if(NOT isnan(l.dti), l.dti, 0) AS dti,
    if(NOT isnan(l.fico), l.fico, 700) AS fico,
    if(NOT isnan(l.revol_util), l.revol_util, 0) AS revol_util,
    not_fully_paid,
    len([
        measure FOR measure IN [l.installment, l.log_annual_inc, l.int_rate, l.dti, l.fico, l.revol_util]
        IF measure IS NULL OR isnan(measure)
    ])::INTEGER AS filled_count
FROM loans AS l
