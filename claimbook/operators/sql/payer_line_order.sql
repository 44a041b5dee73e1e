-- Payer lines numbered per bill line, insurers first and the patient's share last.
SELECT tran_id, sr_id, line_id,
    CAST(row_number() OVER (PARTITION BY tran_id, sr_id
        ORDER BY CASE WHEN line_id = -1 THEN 999 ELSE line_id END, line_id) AS INTEGER) AS line_rowid
FROM payer_lines
