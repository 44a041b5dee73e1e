-- uses: charge_payer_rows
-- Known patients' billing lines expanded to their payer lines.
SELECT tran_id, sr_id, line_id, insurance_id, ins_srid, ins_category, adjusted_amt, payer_resp_party_type,
    line_rowid, has_payer_line
FROM charge_payer_rows
