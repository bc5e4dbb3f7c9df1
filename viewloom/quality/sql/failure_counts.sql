-- A row per row of "tests", which the enclosing statement defines.
SELECT model, column_name, test_name, count(failing.model) AS failing_rows, failing_rows = 0 AS passed
FROM tests
LEFT JOIN {{ failing_cells }} AS failing USING (model, column_name, test_name)
GROUP BY 1, 2, 3
