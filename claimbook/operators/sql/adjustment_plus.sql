-- uses: line_measures
-- Per bill line: adjustment_plus.
SELECT tran_id, sr_id, adjustment_plus FROM line_measures
