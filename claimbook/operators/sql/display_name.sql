-- 'Last, First' of every employee.
SELECT srno, name || ', ' || first_name AS display_name FROM master_codes WHERE code_set = 'employee'
