-- uses: receipt_rows
-- Office and provider of each receipt with 'All' defaults.
SELECT receipt_id, office_id, office_code, office, doctor_id, provider, perf_doctor_id, performing_provider
FROM receipt_rows
