SELECT test_kind, cell.*
FROM $staged_cells AS cell JOIN $data_tests AS test
    ON test.model = cell.model AND column_names = column_name
