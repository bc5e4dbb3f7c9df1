-- The rows of "cells" that fail a row of "tests". The enclosing statement defines both.
WITH tested AS (
    SELECT *, count(*) OVER (PARTITION BY model, column_name, test_name, value) AS copies
    FROM tests
    JOIN cells USING (model, column_name)
    WHERE (value IS NULL) = (test_name = 'not_null')
), parents AS (
    SELECT DISTINCT [model, column_name] AS args, value, true AS found FROM cells
)
SELECT model, column_name, test_name, record_id
FROM tested
LEFT JOIN parents USING (args, value)
WHERE CASE test_name
    WHEN 'not_null' THEN true
    WHEN 'unique' THEN copies > 1
    WHEN 'accepted_values' THEN NOT list_contains(args, value)
    WHEN 'accepted_range' THEN value::DOUBLE NOT BETWEEN args[1]::DOUBLE AND args[2]::DOUBLE
    WHEN 'positive_values' THEN value::DOUBLE <= 0 OR isnan(value::DOUBLE)
    WHEN 'relationships' THEN found IS NULL END
