SELECT DISTINCT * FROM loans WHERE purpose <> 'null'
