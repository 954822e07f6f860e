SELECT
    row_id,
    not_fully_paid,
    count(*) OVER (PARTITION BY not_fully_paid) AS class_size,
    count(*) OVER () / (count(DISTINCT not_fully_paid) OVER () * class_size) AS weight
FROM labelled_loans
