"""Medical-billing revenue ledger on Spark DataFrames.

From bills, bill lines, payer lines, receipts, fee schedules and patients it
builds one ledger of charges, allowed amounts, write-offs, payments,
refunds, balances due and accounts-receivable aging, plus reports and
data-quality checks over it.  Everything is composed from built-in Spark
operators.
"""

__version__ = "0.1.0"
