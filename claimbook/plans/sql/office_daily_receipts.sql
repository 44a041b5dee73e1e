-- Money received and refunded per office and day.
SELECT coalesce(o.srno, 0) AS office_id, coalesce(o.code, 'All') AS office_code, coalesce(o.name, 'All') AS office,
    r.receipt_date, CAST(sum(r.amount) AS DECIMAL(28, 2)) AS gross_revenue,
    CAST(sum(r.refund_amount) AS DECIMAL(28, 2)) AS refund, count(*) AS receipt_rows
FROM receipts r
LEFT JOIN (SELECT srno, code, name FROM master_codes WHERE code_set = 'office') o ON o.srno = r.office_id
GROUP BY ALL
