SELECT * FROM rates_by_purpose
