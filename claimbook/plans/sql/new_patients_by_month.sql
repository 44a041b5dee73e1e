-- uses: charge_ledger
-- Patients and visits per office and service month.
SELECT office_id, date_trunc('month', actual_date)::DATE AS service_month,
    CAST(sum(patient_count) AS BIGINT) AS patient_count, CAST(sum(patient_visit_count) AS BIGINT) AS patient_visit_count
FROM charge_ledger
GROUP BY ALL
