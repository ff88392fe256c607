SELECT CAST(row_number() OVER (ORDER BY status DESC, fail_count DESC, table_name, test_name) AS INTEGER) AS position,
       *
FROM dq
