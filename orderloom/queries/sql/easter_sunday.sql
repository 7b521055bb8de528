SELECT b.order_intakeid, year(b.invoice_print_date)::INT AS jahr, e.easter AS easter_sunday
FROM order_intake b
LEFT JOIN {{easter_dates}} e ON e.jahr = year(b.invoice_print_date)
