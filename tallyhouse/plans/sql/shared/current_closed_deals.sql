SELECT * FROM raw_closed_deals
WHERE $populated(mql_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY mql_id
    ORDER BY _loaded_at DESC, seller_id DESC, won_date DESC, business_segment DESC,
        has_company DESC, has_gtin DESC, declared_product_catalog_size DESC,
        declared_monthly_revenue DESC
)
