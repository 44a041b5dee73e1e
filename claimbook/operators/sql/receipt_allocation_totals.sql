-- Per receipt id: allocated amount and its overpaid part.
SELECT tran_id,
    CAST(sum(amount) AS DECIMAL(28, 2)) AS amount,
    CAST(sum(CASE WHEN op_type = 1 THEN coalesce(amount, 0) - coalesce(refund_amount, 0) ELSE 0 END) AS DECIMAL(28, 2))
        AS over_paid
FROM receipt_allocations
GROUP BY tran_id
