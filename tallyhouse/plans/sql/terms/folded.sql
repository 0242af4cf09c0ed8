strip_accents(lower(nullif(regexp_replace($text, '^\p{Zs}+|\p{Zs}+\z', '', 'g'), '')))
