"""arledger: accounts-receivable jobs for a multi-tenant invoicing ledger on Spark.

Every operator takes DataFrames (usually through a :class:`~arledger.sources.ledger.Ledger`)
and returns DataFrames; nothing is collected to the driver. ``arledger.jobs`` holds the
runnable entry points that read a ledger folder and return one result each.
"""

__version__ = "0.1.0"
