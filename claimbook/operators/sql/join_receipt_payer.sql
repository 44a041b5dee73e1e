-- uses: receipt_rows
-- Plan and carrier master names found through the computed keys.
SELECT receipt_id, plan_id AS plan_key, plan_name, carrier_id AS carrier_key, carrier_name FROM receipt_rows
