-- uses: charge_ledger, receipt_ledger
-- Both sides of the ledger by position, identical rows once.
SELECT * FROM charge_ledger
UNION
SELECT * FROM receipt_ledger
