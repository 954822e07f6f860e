SELECT DISTINCT * FROM cleaned_loans
