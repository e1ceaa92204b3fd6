"""rosterline: rule-based sales-force segmentation and audited warehouse loads on Spark.

* ``sources``    -- table schemas, table sources, conform jobs with quarantine
* ``operators``  -- DataFrame operators: calendar, roster, catalog, membership,
                    bundles, features, measures, propensity
* ``functions``  -- column-level building blocks: countries, clocks, rules, broadcast sizing
* ``plans``      -- end-to-end queries, the segmentation job, warehouse loads
* ``streaming``  -- Structured Streaming state and ingest jobs
"""
