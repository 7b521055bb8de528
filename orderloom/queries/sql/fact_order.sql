SELECT
    order_id, provider_id, customer_id, counterparty_id,
    invoice_provider_id, invoice_insurer_id, invoice_customer_id,
    if(payout_ok, o.payout_date::DATE, NULL) AS payout_date,
    if(capture_ok, o.capture_date::DATE, NULL) AS capture_date,
    if(NOT payout_ok, 19000101, strftime(o.payout_date, '%Y%m%d')::INT) AS auszahlungsdate_key,
    if(NOT capture_ok, 19000101, strftime(o.capture_date, '%Y%m%d')::INT) AS capture_date_key,
    import_type,
    CASE WHEN import_type BETWEEN 0 AND 7
        THEN ['Manual', 'Scan', 'Correction', 'Legacy', 'Channel_B', 'Historic', 'Channel_C',
            'Channel_D'][import_type + 1]
        ELSE 'Unknown (' || import_type || ')' END AS import_type_label,
    exported, in_progress, deleted,
    coalesce(o.correction_id, 0) AS correction_id,
    if(o.correction_id > 0, 1, 0) AS is_correction,
    altid, order_id_deleted,
    if(order_id_deleted > 0, 1, 0) AS has_deleted_version,
    coalesce(
        if(deleted = 1, 'Deleted', NULL),
        if(order_id_deleted > 0, 'Hat deleted Version', NULL),
        if(o.correction_id > 0, 'Correction', NULL),
        if(in_progress = 1, 'In progress', NULL),
        if(exported = 1, 'exported', 'Aktiv')) AS order_status,
    if(deleted = 0 AND in_progress = 0 AND coalesce(o.correction_id, 0) = 0
        AND NOT EXISTS (FROM importfehler f WHERE f.order_id = o.order_id), 1, 0) AS is_gueltiges_order
FROM (
    SELECT *,
        payout_date BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR AS payout_ok,
        capture_date BETWEEN '2000-01-01' AND $as_of + INTERVAL 1 YEAR AS capture_ok
    FROM order_doc
) o
WHERE provider_id > 0
