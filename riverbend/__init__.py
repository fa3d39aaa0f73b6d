"""riverbend: batch and streaming data pipelines on Spark DataFrames.

The package is organised by role:

* ``sources``   - readers and writers (topics, landed files, tables, JDBC).
* ``functions`` - column-expression helpers (JSON rules, hashing, masking).
* ``operators`` - reusable ``DataFrame -> DataFrame`` building blocks
  (deduplication, ranking, sessions, islands, as-of and interval joins,
  skew handling, slowly changing dimensions).
* ``plans``     - the domain jobs built from them: click analytics, the
  continent statistics ETL, insurance analytics, Data Vault loading,
  holder history and delivery operations.
* ``streaming`` - Structured Streaming jobs that share the batch logic.
"""

__version__ = "0.1.0"
