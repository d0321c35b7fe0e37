"""strata: a layered e-commerce lake on Apache Spark.

Raw (bronze) snapshots of the source ``users`` and ``orders`` tables are landed
per run date, standardized into silver tables and modelled into a customer
dimension and a daily sales fact (gold). Around that core the package offers
snapshot history, backfills, refresh on arrival, incremental extraction, change
feeds, deduplication, data-quality rules and ad-hoc SQL, all expressed with the
DataFrame, Spark SQL and Structured Streaming APIs.

Sub-packages:

* ``strata.functions``  - column expressions (cleaning, conversion, segments)
* ``strata.sources``    - readers and writers: source snapshots, the lake, JDBC
* ``strata.operators``  - reusable DataFrame operators (dedup, merge, rules, graphs)
* ``strata.plans``      - the models and jobs built from those operators
* ``strata.streaming``  - Structured Streaming jobs over feeds and landings
"""

__version__ = "0.1.0"
