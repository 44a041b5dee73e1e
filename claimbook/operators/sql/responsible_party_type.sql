-- Responsible-party type of each payer line's insurance category.
SELECT tran_id, sr_id, line_id, ins_category,
    CASE WHEN ins_category = 'I' THEN 'CI' WHEN ins_category = 'P' THEN 'PI' ELSE 'P' END AS resp_party_type
FROM payer_lines
