-- 'LastFirst' of every employee.
SELECT srno, name || first_name AS creator_name FROM master_codes WHERE code_set = 'employee'
