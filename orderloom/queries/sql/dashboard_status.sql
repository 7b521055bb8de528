SELECT snapshot_date, e1, format('{:,}', e1) AS e1_formatiert, s3, format('{:,}', s3) AS s3_formatiert,
    ['OK', 'Warnung', 'Kritisch'][severity] AS s3_status,
    ['#28a745', '#ffc107', '#dc3545'][severity] AS s3_color
FROM (SELECT *, 1 + if(s3 > 500, 1, 0) + if(s3 > 1000, 1, 0) AS severity FROM {{warehouse_history}})
