-- The nearest visit of the same patient within a day, else new visits of bills at most a day apart.
WITH near AS (
    SELECT b.tran_id, b.patient_id, b.service_from, b.ref_id AS own, arg_min(v.ref_id, (abs(v.service_from - b.service_from), v.ref_id)) AS found
    FROM bill_headers b
    LEFT JOIN bill_headers v ON b.ref_id IS NULL AND v.ref_id IS NOT NULL AND v.patient_id = b.patient_id AND abs(v.service_from - b.service_from) <= 1
    GROUP BY ALL
),
starts AS (
    SELECT *, coalesce(service_from - lag(service_from) OVER w > 1, true) AS begins
    FROM near WHERE own IS NULL AND found IS NULL AND patient_id IS NOT NULL AND service_from IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id ORDER BY service_from, tran_id)
),
sessions AS (SELECT tran_id, patient_id, count_if(begins) OVER (PARTITION BY patient_id ORDER BY service_from, tran_id) AS session FROM starts),
made AS (SELECT tran_id, -min(tran_id) OVER (PARTITION BY patient_id, session) AS visit_id FROM sessions)
SELECT tran_id, patient_id, coalesce(own, found, visit_id, -tran_id) AS visit_id, own IS NULL AS inferred
FROM near LEFT JOIN made USING (tran_id)
