-- The standard checks, for the baseline run and for the full run.
WITH key_names AS (
    SELECT *, unnest([1, 2]) AS run_number FROM $key_names WHERE table_name <> 'order_reviews'
), key_counts AS (
    SELECT run_number, stem, count(key) AS total, count(*) FILTER (NOT has_key) AS missing,
        count(key) - count(DISTINCT key) AS surplus
    FROM key_names LEFT JOIN (SELECT * FROM $runs JOIN $keyed_rows ON _loaded_at < sees_until)
        USING (run_number, table_name)
    GROUP BY run_number, stem
), seen AS (
    SELECT run_number, table_name, column_name, value
    FROM $runs JOIN $cells ON _loaded_at < sees_until
), orphan_counts AS (
    SELECT link.run_number, enforced,
        child_table || '_' || link.column_name || '_references_' || parent_table AS name,
        count(child.value) - count(parent.value) AS orphans, count(child.value) AS total
    FROM (SELECT *, unnest([1, 2]) AS run_number FROM $links) AS link
    LEFT JOIN (SELECT * FROM seen WHERE $populated(value)) AS child
        ON child.run_number = link.run_number AND child.table_name = child_table
        AND child.column_name = link.column_name
    LEFT JOIN (SELECT DISTINCT * FROM seen) AS parent
        ON parent.run_number = link.run_number AND parent.table_name = parent_table
        AND parent.column_name = link.column_name AND parent.value = child.value
    GROUP BY ALL
), repeat_counts AS (
    SELECT run_number, name, count(value) - count(DISTINCT value) AS surplus, count(value) AS total
    FROM (
        SELECT *, unnest([1, 2]) AS run_number FROM (VALUES
            ('orders_with_multiple_reviews', 'order_reviews', 'order_id'),
            ('closed_deals_with_repeated_sellers', 'closed_deals', 'seller_id'),
            ('customers_with_repeated_unique_ids', 'customers', 'customer_unique_id')
        ) AS watched(name, table_name, column_name)
    ) LEFT JOIN seen USING (run_number, table_name, column_name)
    GROUP BY run_number, name
), time_steps AS (
    SELECT run_number,
        unnest([
            'orders_approval_not_before_purchase',
            'orders_carrier_handoff_not_before_approval',
            'orders_customer_delivery_not_before_carrier_handoff'
        ]) AS name,
        unnest([approved < purchased, handed_off < approved, delivered < handed_off]) AS reversed
    FROM $runs LEFT JOIN $order_times ON _loaded_at < sees_until
), charged AS (
    SELECT run_number, order_id, sum($as_decimal(price)) + sum($as_decimal(freight_value)) AS due
    FROM $runs JOIN raw_order_items ON _loaded_at < sees_until GROUP BY run_number, order_id
), paid AS (
    SELECT run_number, order_id, sum($as_decimal(payment_value)) AS received
    FROM $runs JOIN raw_order_payments ON _loaded_at < sees_until GROUP BY run_number, order_id
), counts(run_number, check_name, category, enforced, affected_rows, total_rows) AS (
    SELECT run_number, stem || '_not_null', 'completeness', true, missing, total FROM key_counts
    UNION ALL
    SELECT run_number, stem || '_unique', 'uniqueness', true, surplus, total FROM key_counts
    UNION ALL
    SELECT run_number, name, 'integrity', enforced, orphans, total FROM orphan_counts
    UNION ALL
    SELECT run_number, name, 'cardinality', false, surplus, total FROM repeat_counts
    UNION ALL
    SELECT run_number, name, 'consistency', true, count(*) FILTER (reversed), count(reversed)
    FROM time_steps GROUP BY run_number, name
    UNION ALL
    SELECT run_number, 'order_items_non_negative_values', 'validity', true,
        count(*) FILTER (least($as_decimal(price), $as_decimal(freight_value)) < 0),
        count(_loaded_at)
    FROM $runs LEFT JOIN raw_order_items ON _loaded_at < sees_until GROUP BY run_number
    UNION ALL
    SELECT run_number, 'order_payments_non_negative_value', 'validity', true,
        count(*) FILTER ($as_decimal(payment_value) < 0), count(_loaded_at)
    FROM $runs LEFT JOIN raw_order_payments ON _loaded_at < sees_until GROUP BY run_number
    UNION ALL
    SELECT run_number, 'orders_item_and_payment_value_reconciliation', 'consistency', false,
        count(*) FILTER (due - received NOT BETWEEN -0.01 AND 0.01), count(order_id)
    FROM $runs LEFT JOIN (SELECT * FROM charged JOIN paid USING (run_number, order_id))
        USING (run_number)
    GROUP BY run_number
)
SELECT run_number, check_name, category,
    CASE WHEN NOT enforced THEN 'observed' WHEN affected_rows = 0 THEN 'passed' ELSE 'failed' END
        AS status,
    affected_rows, total_rows, affected_rows / greatest(total_rows, 1) AS affected_rate
FROM counts
