CASE WHEN regexp_full_match($text,
    '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
THEN try_cast(round(try_cast(trim($text, E' \t\r\n') AS DECIMAL(38, 20)), 2) AS DECIMAL(18, 2)) END
