-- uses: line_measures
-- Per bill line: pat_write_off, ins_write_off, total_write_off.
SELECT tran_id, sr_id, pat_write_off, ins_write_off, total_write_off FROM line_measures
