$text < TIMESTAMPTZ '2024-07-01 00:00:00+00'
