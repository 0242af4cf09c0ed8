CASE WHEN regexp_full_match(trim($text, E' \t\r\n'),
        '\d{4}(-\d\d?-|/\d\d?/)\d\d?'
        || '([ T]([01]?\d|2[0-3]):[0-5]?\d(:[0-5]?\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)?)?')
    AND NOT starts_with(trim($text, E' \t\r\n'), '0000')
THEN try_cast(regexp_replace(trim($text, E' \t\r\n'), '(Z|[+-]\d\d:\d\d)\z', '') AS TIMESTAMP) END
