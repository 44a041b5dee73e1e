-- Insurer payer lines with the carrier each falls under.
SELECT DISTINCT p.tran_id, p.sr_id, p.line_id, coalesce(c.srno, 0) AS carrier_id, coalesce(c.name, 'Patient Responsible') AS insurance_carrier
FROM payer_lines p
LEFT JOIN master_codes m ON m.code_set = 'plan' AND m.srno = p.insurance_id
LEFT JOIN master_codes c ON c.code_set = 'carrier' AND c.srno = m.parent_srno
WHERE p.line_id <> -1
