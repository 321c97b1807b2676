"""ledgerline: a PySpark sales warehouse.

Raw order, customer and product extracts become bronze, silver and gold
layers, quality reports, analytics, streaming loads and models.  The public
entry points are the functions in :mod:`ledgerline.jobs`.
"""
