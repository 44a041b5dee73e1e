-- uses: billing_lines, charge_ledger, receipt_ledger
-- Failure counts of the five declared data tests.
SELECT model, column_name, test, failures, failures = 0 AS passed FROM (
    SELECT 'billing_lines' AS model, 'tran_id' AS column_name, 'not_null' AS test,
        (SELECT count(*) FROM billing_lines WHERE tran_id IS NULL) AS failures
    UNION ALL
    SELECT 'staged_receipts', 'receipt_id', 'unique',
        (SELECT count(*) FROM (SELECT receipt_id FROM receipts WHERE receipt_id IS NOT NULL
                               GROUP BY receipt_id HAVING count(*) > 1) d)
    UNION ALL
    SELECT 'staged_receipts', 'receipt_id', 'not_null', (SELECT count(*) FROM receipts WHERE receipt_id IS NULL)
    UNION ALL
    SELECT 'charge_ledger', 'row_type', 'accepted_values',
        (SELECT count(DISTINCT row_type) FROM charge_ledger WHERE row_type IS NOT NULL AND row_type <> 'C')
    UNION ALL
    SELECT 'receipt_ledger', 'patient_id', 'relationships',
        (SELECT count(*) FROM receipt_ledger WHERE patient_id IS NOT NULL
            AND patient_id NOT IN (SELECT id FROM patients WHERE id IS NOT NULL))
) t
