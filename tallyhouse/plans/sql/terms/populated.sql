coalesce(regexp_matches($text, '[^\p{Zs}]'), false)
