-- Pairs of fee periods that price the same code on the same day.
SELECT DISTINCT a.schedule_id, a.cpt_code, a.period_id AS period_a, b.period_id AS period_b,
    CAST(greatest(a.from_date, b.from_date) + 1 AS DATE) AS first_day,
    CAST(least(a.to_date, b.to_date) - 1 AS DATE) AS last_day
FROM fee_prices a
JOIN fee_prices b ON a.schedule_id = b.schedule_id AND a.cpt_code = b.cpt_code AND a.period_id < b.period_id
WHERE a.from_date IS NOT NULL AND a.to_date IS NOT NULL AND b.from_date IS NOT NULL AND b.to_date IS NOT NULL
    AND greatest(a.from_date, b.from_date) + 1 <= least(a.to_date, b.to_date) - 1
