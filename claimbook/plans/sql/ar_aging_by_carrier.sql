-- uses: charge_ledger
-- AR aging per carrier.
SELECT carrier_id, insurance_carrier, CAST(sum(total_balance_due) AS DECIMAL(28, 2)) AS total_balance_due, CAST(sum(ar_30) AS DECIMAL(28, 2)) AS ar_30, CAST(sum(ar_30_60) AS DECIMAL(28, 2)) AS ar_30_60, CAST(sum(ar_60_90) AS DECIMAL(28, 2)) AS ar_60_90, CAST(sum(ar_90) AS DECIMAL(28, 2)) AS ar_90
FROM charge_ledger
GROUP BY carrier_id, insurance_carrier
