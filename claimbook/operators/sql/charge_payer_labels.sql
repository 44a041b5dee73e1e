-- uses: join_dimensions
-- Carrier and plan ids and names of each charge row with their defaults.
SELECT tran_id, sr_id, line_id,
    CAST(CASE WHEN line_id IS NULL THEN 0 ELSE coalesce(carrier_srno, 0) END AS BIGINT) AS carrier_id,
    CASE WHEN line_id IS NULL THEN '(Zero Charge)' ELSE coalesce(carrier_name, 'Patient Responsible') END
        AS insurance_carrier,
    CAST(CASE WHEN line_id IS NULL THEN 0 ELSE coalesce(plan_srno, 0) END AS BIGINT) AS plan_id,
    CASE WHEN line_id IS NULL THEN '(Zero Charge)' ELSE coalesce(plan_name, 'Patient Responsible') END
        AS insurance_plan
FROM join_dimensions
