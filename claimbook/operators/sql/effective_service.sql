-- uses: coded_lines
-- Shown and lookup service date and procedure code of each bill line.
SELECT tran_id, sr_id, form_flag, shown_service_date AS service_date, shown_billing_id AS billing_id,
    lookup_code, lookup_date
FROM coded_lines
