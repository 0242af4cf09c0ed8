SELECT model, column_name, value, count(*) AS occurrences
FROM $tested_cells
WHERE test_kind = 'unique' AND value IS NOT NULL
GROUP BY ALL HAVING occurrences > 1
