-- Patient ids whose birth dates agree and whose names differ by one letter at most, chained.
WITH RECURSIVE named AS (
    SELECT id, birth_date, strip_accents(nfc_normalize(lower(trim(lastname)))) AS l, strip_accents(nfc_normalize(lower(trim(firstname)))) AS f FROM patients
),
pairs AS (
    SELECT a.id, b.id AS other FROM named a JOIN named b USING (birth_date)
    WHERE a.l <> '' AND a.f <> '' AND b.l <> '' AND b.f <> '' AND levenshtein(a.l, b.l) <= 1 AND levenshtein(a.f, b.f) <= 1
),
reached AS (SELECT id, id AS other FROM patients UNION SELECT r.id, p.other FROM reached r JOIN pairs p ON p.id = r.other)
SELECT id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY id
