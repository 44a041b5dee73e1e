-- Entry dates of each bill header and line.
SELECT h.tran_id, l.sr_id, CAST(h.created_date AS DATE) AS billheader_created_date,
    CAST(l.created_date AS DATE) AS billdetail_created_date
FROM bill_headers h
JOIN bill_lines l ON l.tran_id = h.tran_id
