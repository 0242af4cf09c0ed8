CAST(date_trunc('month', $text AT TIME ZONE 'UTC') AS DATE)
