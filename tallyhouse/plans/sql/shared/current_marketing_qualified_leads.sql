SELECT * FROM raw_marketing_qualified_leads
WHERE $populated(mql_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY mql_id
    ORDER BY _loaded_at DESC, first_contact_date DESC, landing_page_id DESC, origin DESC
)
