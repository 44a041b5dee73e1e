-- Bills whose total differs from the sum of their exported lines.
SELECT h.tran_id, h.bill_no, h.total_amt, l.line_total, l.n_lines,
    CAST(h.total_amt - l.line_total AS DECIMAL(28, 2)) AS difference
FROM bill_headers h
JOIN (SELECT tran_id, CAST(sum(amount) AS DECIMAL(28, 2)) AS line_total, count(*) AS n_lines
      FROM bill_lines GROUP BY tran_id) l ON l.tran_id = h.tran_id
WHERE CAST(h.total_amt AS DECIMAL(28, 2)) IS DISTINCT FROM l.line_total
