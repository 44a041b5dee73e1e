-- uses: receipt_rows
-- Carrier and plan ids and names of each receipt.
SELECT receipt_id, paid_by, ins_type, carrier_id, insurance_carrier, plan_id, insurance_plan FROM receipt_rows
