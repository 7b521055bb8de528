SELECT
    intake_date,
    sum(count_orders)::BIGINT AS eingang,
    sum(count_orders * is_sentinel)::BIGINT AS of_which_sentinel,
    sum(if(sorting_category IN ('Manual', 'DoNotCapture') AND NOT electronic, count_orders, 0))::BIGINT AS sorting
FROM (
    SELECT b.*, EXISTS (
        FROM order_doc o
        WHERE (o.provider_id = b.provider_id AND o.payout_date = b.invoice_print_date::TIMESTAMP)
            AND import_type IN (1, 2) AND deleted = 0 AND coalesce(correction_id, 0) = 0
    ) AS electronic
    FROM {{fact_order_intake}} b
)
JOIN {{dim_provider}} USING (provider_id)
GROUP BY intake_date
