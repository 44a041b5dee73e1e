-- Open balance per payer line from its open aging entries.
SELECT tran_id, sr_id, line_id, CAST(sum(amount - amt_adjusted) AS DECIMAL(28, 2)) AS balance
FROM aging_entries
WHERE amount - amt_adjusted > 0
GROUP BY tran_id, sr_id, line_id
