-- uses: charge_ledger, receipt_ledger
-- Receipt money and AR buckets reconciled with their sources.
SELECT check_name, ledger_value, source_value, ledger_value = source_value AS holds
FROM (
    SELECT 'gross_revenue' AS check_name,
        CAST(coalesce((SELECT sum(gross_revenue) FROM receipt_ledger), 0) AS DECIMAL(28, 2)) AS ledger_value,
        CAST(coalesce((SELECT sum(amount) FROM receipts), 0) AS DECIMAL(28, 2)) AS source_value
    UNION ALL
    SELECT 'refund',
        CAST(coalesce((SELECT sum(refund) FROM receipt_ledger), 0) AS DECIMAL(28, 2)),
        CAST(coalesce((SELECT sum(refund_amount) FROM receipts), 0) AS DECIMAL(28, 2))
    UNION ALL
    SELECT 'ar_buckets',
        CAST(coalesce(sum(ar_30 + ar_30_60 + ar_60_90 + ar_90), 0) AS DECIMAL(28, 2)),
        CAST(coalesce(sum(total_balance_due), 0) AS DECIMAL(28, 2))
    FROM charge_ledger
    WHERE actual_date IS NOT NULL AND total_balance_due IS NOT NULL
) c
