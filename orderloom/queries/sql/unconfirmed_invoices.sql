WITH valid AS (FROM {{fact_order}} WHERE is_gueltiges_order = 1)
SELECT d.*,
    (SELECT min(counterparty_id) FROM valid WHERE valid.invoice_insurer_id = d.invoice_insurer_id)
        AS counterparty_id
FROM {{dim_invoice_insurer}} d
WHERE status = 1 AND istdeleted = 0 AND correction_id = 0
    AND invoice_insurer_id IN (
        SELECT invoice_insurer_id FROM valid
        UNION SELECT invoice_id FROM invoice WHERE len(zusatzposition) > 0)
