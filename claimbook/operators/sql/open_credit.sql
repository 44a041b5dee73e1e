-- uses: line_measures
-- Per bill line: open_credit.
SELECT tran_id, sr_id, open_credit FROM line_measures
