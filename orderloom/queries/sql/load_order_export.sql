SELECT change_id, export_date, order_id, exported, in_progress, deleted, payout_date, capture_date,
    erstellt_am, scan_date, geaendert_am, net_amount, reject_reason
FROM {{converted_export}}
