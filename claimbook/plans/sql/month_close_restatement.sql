-- uses: charge_ledger
-- Charges and receipts of each month as known at its end and as known now.
SELECT month, coalesce(sum(c) FILTER (known), 0) AS charges_at_close, coalesce(sum(c), 0) AS charges_now,
    coalesce(sum(c), 0) - coalesce(sum(c) FILTER (known), 0) AS charges_change,
    coalesce(sum(r) FILTER (known), 0) AS receipts_at_close, coalesce(sum(r), 0) AS receipts_now,
    coalesce(sum(r), 0) - coalesce(sum(r) FILTER (known), 0) AS receipts_change
FROM (
    SELECT CAST(date_trunc('month', actual_date) AS DATE) AS month, charges AS c, NULL AS r,
        billheader_created_date <= last_day(actual_date) AND billdetail_created_date <= last_day(actual_date) AS known
    FROM charge_ledger WHERE actual_date IS NOT NULL
    UNION ALL
    SELECT CAST(date_trunc('month', receipt_date) AS DATE), NULL, amount, loaded_at < last_day(receipt_date) + INTERVAL 1 DAY
    FROM receipts WHERE receipt_date IS NOT NULL
) m
GROUP BY month
