-- Nulls and duplicates in the natural keys of the source tables.
SELECT table_name, key_columns, CAST(null_key_rows AS BIGINT) AS null_key_rows,
    CAST(duplicated_keys AS BIGINT) AS duplicated_keys, CAST(excess_rows AS BIGINT) AS excess_rows
FROM (
    SELECT 'bill_headers' AS table_name, 'tran_id' AS key_columns,
        (SELECT count(*) FROM bill_headers WHERE tran_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT tran_id FROM bill_headers WHERE tran_id IS NOT NULL GROUP BY tran_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM bill_headers WHERE tran_id IS NOT NULL GROUP BY tran_id) d) AS excess_rows
    UNION ALL
    SELECT 'bill_lines' AS table_name, 'tran_id, sr_id' AS key_columns,
        (SELECT count(*) FROM bill_lines WHERE tran_id IS NULL OR sr_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT tran_id, sr_id FROM bill_lines WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL GROUP BY tran_id, sr_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM bill_lines WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL GROUP BY tran_id, sr_id) d) AS excess_rows
    UNION ALL
    SELECT 'case_codes' AS table_name, 'tran_id, sr_id' AS key_columns,
        (SELECT count(*) FROM case_codes WHERE tran_id IS NULL OR sr_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT tran_id, sr_id FROM case_codes WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL GROUP BY tran_id, sr_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM case_codes WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL GROUP BY tran_id, sr_id) d) AS excess_rows
    UNION ALL
    SELECT 'payer_lines' AS table_name, 'tran_id, sr_id, line_id' AS key_columns,
        (SELECT count(*) FROM payer_lines WHERE tran_id IS NULL OR sr_id IS NULL OR line_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT tran_id, sr_id, line_id FROM payer_lines WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL AND line_id IS NOT NULL GROUP BY tran_id, sr_id, line_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM payer_lines WHERE tran_id IS NOT NULL AND sr_id IS NOT NULL AND line_id IS NOT NULL GROUP BY tran_id, sr_id, line_id) d) AS excess_rows
    UNION ALL
    SELECT 'receipts' AS table_name, 'receipt_id' AS key_columns,
        (SELECT count(*) FROM receipts WHERE receipt_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT receipt_id FROM receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM receipts WHERE receipt_id IS NOT NULL GROUP BY receipt_id) d) AS excess_rows
    UNION ALL
    SELECT 'patients' AS table_name, 'id' AS key_columns,
        (SELECT count(*) FROM patients WHERE id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT id FROM patients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM patients WHERE id IS NOT NULL GROUP BY id) d) AS excess_rows
    UNION ALL
    SELECT 'patient_type_assignments' AS table_name, 'srno' AS key_columns,
        (SELECT count(*) FROM patient_type_assignments WHERE srno IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT srno FROM patient_type_assignments WHERE srno IS NOT NULL GROUP BY srno HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM patient_type_assignments WHERE srno IS NOT NULL GROUP BY srno) d) AS excess_rows
    UNION ALL
    SELECT 'procedure_codes' AS table_name, 'billing_id' AS key_columns,
        (SELECT count(*) FROM procedure_codes WHERE billing_id IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT billing_id FROM procedure_codes WHERE billing_id IS NOT NULL GROUP BY billing_id HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM procedure_codes WHERE billing_id IS NOT NULL GROUP BY billing_id) d) AS excess_rows
    UNION ALL
    SELECT 'fee_prices' AS table_name, 'schedule_id, period_id, cpt_code' AS key_columns,
        (SELECT count(*) FROM fee_prices WHERE schedule_id IS NULL OR period_id IS NULL OR cpt_code IS NULL) AS null_key_rows,
        (SELECT count(*) FROM (SELECT schedule_id, period_id, cpt_code FROM fee_prices WHERE schedule_id IS NOT NULL AND period_id IS NOT NULL AND cpt_code IS NOT NULL GROUP BY schedule_id, period_id, cpt_code HAVING count(*) > 1) d) AS duplicated_keys,
        (SELECT coalesce(sum(n - 1), 0) FROM (SELECT count(*) AS n FROM fee_prices WHERE schedule_id IS NOT NULL AND period_id IS NOT NULL AND cpt_code IS NOT NULL GROUP BY schedule_id, period_id, cpt_code) d) AS excess_rows
) k
