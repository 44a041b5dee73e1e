-- uses: billing_lines, primary_patient
-- Known patients' billing lines times their payer lines (lines without payers kept once).
SELECT
    bl.*, pp.patient_type, pp.patient_type_description, pp.ref_party_id, pp.referral_source,
    pl.line_id, pl.insurance_id, pl.ins_srid, pl.ins_category, pl.adjusted_amt,
    CASE WHEN pl.tran_id IS NULL THEN NULL
         WHEN pl.ins_category = 'I' THEN 'CI' WHEN pl.ins_category = 'P' THEN 'PI' ELSE 'P' END
        AS payer_resp_party_type,
    CAST(pl.line_rowid AS INTEGER) AS line_rowid,
    pl.tran_id IS NOT NULL AS has_payer_line
FROM billing_lines bl
JOIN primary_patient pp ON pp.patient_id = bl.patient_id
LEFT JOIN (
    SELECT *, row_number() OVER (PARTITION BY tran_id, sr_id
        ORDER BY CASE WHEN line_id = -1 THEN 999 ELSE line_id END, line_id) AS line_rowid
    FROM payer_lines
) pl ON pl.tran_id = bl.tran_id AND pl.sr_id = bl.sr_id
