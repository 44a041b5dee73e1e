-- Aging entries that are still open.
SELECT tran_id, sr_id, line_id, amount, amt_adjusted, posted_date,
    CAST(amount - amt_adjusted AS DECIMAL(28, 2)) AS open_amount
FROM aging_entries
WHERE amount - amt_adjusted > 0
