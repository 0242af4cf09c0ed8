CAST($text AT TIME ZONE 'UTC' AS DATE)
