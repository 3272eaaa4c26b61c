"""ledgerline: incremental multi-currency order and payments analytics on Spark.

The library is organised by what the code does:

- ``sources``   typed reads of the order, ledger, target, rate and payments
  tables, payload parsing, JDBC export and the date-clustered layout;
- ``functions`` column expressions: exact money arithmetic, id rules, seeded
  synthetic values;
- ``operators`` DataFrame-in, DataFrame-out building blocks (validation,
  rates, ledger, conversion, purchases mart, reports, generation);
- ``plans``     end-to-end jobs that read tables, run operators and write
  their results;
- ``streaming`` Structured Streaming versions of the recurring jobs.
"""

__version__ = "0.1.0"
