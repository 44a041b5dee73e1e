-- uses: coded_lines
-- Procedure description by the lookup code; unknown codes drop out.
SELECT x.tran_id, x.sr_id, x.lookup_code, p.descr AS cpt_descr
FROM coded_lines x
JOIN procedure_codes p ON p.billing_id = x.lookup_code
