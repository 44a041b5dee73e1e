-- uses: coded_lines
-- Days from the shown service date to today.
SELECT tran_id, sr_id, shown_service_date AS service_date,
    CAST(date_diff('day', shown_service_date, current_date) AS INTEGER) AS age_days
FROM coded_lines
