SELECT
    row_id,
    [if(category = purpose, 1, 0) FOR category IN purposes] AS indicators,
    'purpose_' || purpose AS hot_column
FROM staged_with_purposes
