CASE WHEN regexp_full_match($text,
    '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
    AND isfinite(try_cast(trim($text, E' \t\r\n') AS DOUBLE))
THEN try_cast(trim($text, E' \t\r\n') AS DOUBLE) END
