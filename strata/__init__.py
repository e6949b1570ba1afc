"""strata: a layered (bronze, silver, gold) retail warehouse built on Spark DataFrames.

Raw CRM and ERP extracts are loaded into typed bronze tables, cleansed and
reconciled into silver tables, and published as a gold star schema (two
dimensions and one sales fact) with surrogate keys.  Data-quality checks
return the offending rows at every layer.

Sub-packages:

* ``sources``    table contracts, delivered-file parsing, versioned table storage
* ``functions``  column expressions for cleansing (trim, decode, repair, ...)
* ``operators``  reusable DataFrame operators (dedup, history, keys, joins, checks)
* ``plans``      the warehouse itself: silver, gold, checks, reports, loads, merges
* ``streaming``  Structured Streaming jobs over delivered extract lines
"""

__version__ = "0.1.0"
