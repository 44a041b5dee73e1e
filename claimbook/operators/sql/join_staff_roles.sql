-- Creator and provider names of each bill line.
SELECT h.tran_id, l.sr_id,
    e1.name || e1.first_name AS bill_created_by, e2.name || e2.first_name AS cpt_created_by,
    e3.name || ', ' || e3.first_name AS provider, e4.name || ', ' || e4.first_name AS performing_provider
FROM bill_headers h
JOIN bill_lines l ON l.tran_id = h.tran_id
LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') e1 ON e1.srno = h.createdby_id
LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') e2 ON e2.srno = l.createdby_id
LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') e3 ON e3.srno = h.doctor_id
LEFT JOIN (SELECT srno, name, first_name FROM master_codes WHERE code_set = 'employee') e4
    ON e4.srno = h.perf_provider_id
