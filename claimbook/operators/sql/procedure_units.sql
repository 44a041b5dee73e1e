-- uses: line_measures
-- Per bill line: cpt_count.
SELECT tran_id, sr_id, cpt_count FROM line_measures
