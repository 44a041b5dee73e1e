-- uses: line_measures
-- Per bill line: patient_count, patient_visit_count.
SELECT tran_id, sr_id, patient_count, patient_visit_count FROM line_measures
