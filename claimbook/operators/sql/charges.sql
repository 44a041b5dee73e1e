-- uses: line_measures
-- Per bill line: charges.
SELECT tran_id, sr_id, charges FROM line_measures
