"""Models (pure DataFrame -> DataFrame functions) and the jobs built from them.

* ``staging``, ``marts``   - silver and gold models
* ``pipeline``             - layer builds, medallion run, backfill (publishing to the lake)
* ``rules``, ``quality``   - the quality gate before gold; deduplicated models
* ``analytics``            - single-run-date analyses of buyers, cohorts and audits
* ``history``              - analyses across run dates (dimension history, restatements, diffs)
* ``identity``             - user version history and email-linked clusters
* ``feed``                 - order change feed: typing, quarantine, merging, incremental extraction
* ``sketches``             - estimates: distinct buyers, quantiles, heavy buyers
* ``binding``              - the models over the shared customer and orders tables
* ``serving``              - ad-hoc SQL over gold views

The ``*.sql`` files beside the modules state, in DuckDB SQL, what several jobs
return; the tests compare the jobs with them.
"""
