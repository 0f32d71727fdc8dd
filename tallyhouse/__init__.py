"""tallyhouse: versioned sales loading, nested-record flattening and sales reporting on Spark.

Subpackages:

* ``functions`` - column-level helpers (naming rule, exact money arithmetic, seeded draws, UTC time).
* ``operators`` - DataFrame -> DataFrame transformations (flatten, load lineage, reports, checks).
* ``sources``   - readers and writers (declared schemas, JSON ingest, generator, versioned tables).
* ``plans``     - batch jobs that read the raw tables and compose operators end to end.
* ``streaming`` - Structured Streaming jobs over the same inputs.
"""

__version__ = "0.1.0"
