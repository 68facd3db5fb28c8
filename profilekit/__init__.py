"""Profile analytics on Spark: parse, validate and aggregate a user-profile stream.

Sub-packages:

* ``sources``   - landed topic and stored tables (read, publish, re-key)
* ``functions`` - column expressions of the flat profile and its checks
* ``operators`` - DataFrame-to-DataFrame jobs (parse, aggregate, upsert, privacy)
* ``streaming`` - Structured Streaming jobs and idempotent micro-batch sinks
* ``plans``     - named jobs over a folder of input tables
"""

__version__ = "0.1.0"
