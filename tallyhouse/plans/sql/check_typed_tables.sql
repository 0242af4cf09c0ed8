WITH counts(check_name, category, affected_rows, total_rows) AS (
    SELECT 'lineitem_l_orderkey_and_l_linenumber_not_null', 'completeness',
        count(*) FILTER (l_orderkey IS NULL OR l_linenumber IS NULL), count(*)
    FROM lineitem
    UNION ALL
    SELECT 'lineitem_l_orderkey_and_l_linenumber_unique', 'uniqueness',
        count(*) - count(DISTINCT [l_orderkey, l_linenumber]), count(*)
    FROM lineitem
    UNION ALL
    SELECT 'orders_o_custkey_references_customer', 'integrity',
        count(o_custkey) - count(c_custkey), count(o_custkey)
    FROM orders LEFT JOIN (SELECT DISTINCT c_custkey FROM customer) ON o_custkey = c_custkey
    UNION ALL
    SELECT 'orders_o_orderkey_references_lineitem', 'integrity',
        count(o_orderkey) - count(l_orderkey), count(o_orderkey)
    FROM orders LEFT JOIN (SELECT DISTINCT l_orderkey FROM lineitem) ON o_orderkey = l_orderkey
    UNION ALL
    SELECT 'customer_non_negative_balance', 'validity',
        count(*) FILTER (c_acctbal <= -0.005 AND c_acctbal > -1e16), count(*)
    FROM customer
)
SELECT check_name, category,
    CASE WHEN ends_with(check_name, 'references_lineitem') THEN 'observed'
        WHEN affected_rows = 0 THEN 'passed' ELSE 'failed' END AS status,
    affected_rows, total_rows, affected_rows / greatest(total_rows, 1) AS affected_rate
FROM counts
