-- uses: line_measures
-- Per bill line: allowed_amount.
SELECT tran_id, sr_id, allowed_amount FROM line_measures
