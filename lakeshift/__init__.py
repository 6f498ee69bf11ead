"""lakeshift: Spark jobs that plan, run and verify workspace and data-lake migrations.

Every operator is a function from DataFrames to DataFrames. Inventories, plans,
ledgers and reports stay tables, so one job covers many workspaces and accounts
and scales with the executors rather than with the machine that submits it.
"""

__version__ = "0.1.0"
