-- uses: priced_lines
-- Billing lines whose shown code differs from their lookup code.
SELECT tran_id, sr_id, form_flag, billing_id, lookup_code, cpt_descr, allowed_amt
FROM priced_lines
WHERE billing_id IS DISTINCT FROM lookup_code
