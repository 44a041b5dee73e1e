-- uses: final_ledger
-- Ledger totals per primary patient type.
SELECT row_type, patient_type, patient_type_description, CAST(sum(charges) AS DECIMAL(28, 2)) AS charges, CAST(sum(total_write_off) AS DECIMAL(28, 2)) AS total_write_off, CAST(sum(total_balance_due) AS DECIMAL(28, 2)) AS total_balance_due, CAST(sum(gross_revenue) AS DECIMAL(28, 2)) AS gross_revenue, CAST(sum(refund) AS DECIMAL(28, 2)) AS refund
FROM final_ledger
GROUP BY row_type, patient_type, patient_type_description
