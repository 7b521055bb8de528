SELECT
    i.invoice_id AS invoice_provider_id, i.provider_id, i.gross_amount,
    count(o.order_id) AS count_orders,
    if(count_orders = 0, 0, i.gross_amount::DOUBLE / count_orders) AS durchschnitt_pro_order
FROM invoice i
LEFT JOIN order_doc o
    ON o.invoice_provider_id = i.invoice_id AND o.deleted = 0 AND coalesce(o.correction_id, 0) = 0
WHERE i.kind = 'provider' AND i.gross_amount > 0
GROUP BY i.invoice_id, i.provider_id, i.gross_amount
