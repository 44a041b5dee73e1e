-- uses: charge_payer_rows
-- Raw office, plan and carrier master values of each charge row.
SELECT r.tran_id, r.sr_id, r.line_id, r.office_id, o.code AS office_code, o.name AS office_name,
    pn.srno AS plan_srno, pn.name AS plan_name, pn.parent_srno AS plan_carrier,
    c.srno AS carrier_srno, c.name AS carrier_name
FROM charge_payer_rows r
LEFT JOIN (SELECT srno, code, name FROM master_codes WHERE code_set = 'office') o ON o.srno = r.office_id
LEFT JOIN (SELECT srno, name, parent_srno FROM master_codes WHERE code_set = 'plan') pn ON pn.srno = r.insurance_id
LEFT JOIN (SELECT srno, name FROM master_codes WHERE code_set = 'carrier') c ON c.srno = pn.parent_srno
