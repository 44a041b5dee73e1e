-- Lines priced more than one and a half times the middle range away from their code's quartiles.
WITH lines AS (
    SELECT DISTINCT tran_id, sr_id, upper(trim(billing_id)) AS code, billing_amt FROM bill_lines WHERE trim(billing_id) <> ''
),
usual AS (
    SELECT code, list_sort(list(billing_amt)) AS prices, len(prices) AS n,
        prices[CAST(ceil(n / 4) AS INT)] AS q1, prices[CAST(ceil(3 * n / 4) AS INT)] AS q3
    FROM lines GROUP BY code HAVING count(*) >= 20
)
SELECT tran_id, sr_id, code, billing_amt,
    CAST(q1 - 1.5 * (q3 - q1) AS DECIMAL(28, 3)) AS low, CAST(q3 + 1.5 * (q3 - q1) AS DECIMAL(28, 3)) AS high
FROM lines JOIN usual USING (code)
WHERE billing_amt < q1 - 1.5 * (q3 - q1) OR billing_amt > q3 + 1.5 * (q3 - q1)
