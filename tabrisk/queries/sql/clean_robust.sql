SELECT * FROM cleaned_loans
