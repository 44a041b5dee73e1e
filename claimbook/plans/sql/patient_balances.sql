-- uses: charge_ledger
-- Balances per patient.
SELECT patient_id, CAST(sum(pat_balance_due) AS DECIMAL(28, 2)) AS pat_balance_due, CAST(sum(ins_balance_due) AS DECIMAL(28, 2)) AS ins_balance_due, CAST(sum(total_balance_due) AS DECIMAL(28, 2)) AS total_balance_due, CAST(sum(open_credit) AS DECIMAL(28, 2)) AS open_credit, CAST(sum(ar_90) AS DECIMAL(28, 2)) AS ar_90
FROM charge_ledger
GROUP BY patient_id
