CASE WHEN lower(trim($text, E' \t\r\n')) IN ('true', 't', 'yes', 'y', '1') THEN true
    WHEN lower(trim($text, E' \t\r\n')) IN ('false', 'f', 'no', 'n', '0') THEN false END
