"""tidewater: event analytics on Spark DataFrames.

The library turns raw event logs (shop clicks, water-level sensor readings,
typed text lines, order payments and receipts, app-marketing events, ad
clicks and login attempts) into reports, running per-key values, time and
count windows with late-data handling, timer-style alerts and sequence
pattern matches.  Every operator is a plain ``DataFrame -> DataFrame``
function built from Spark SQL expressions, so Catalyst plans and Tungsten
executes the work; Python code runs inside tasks only where a stateful
streaming operator needs it.

Sub-packages:

* ``sources``   - table schemas and readers, raw-line parsers, topic readers
* ``functions`` - column expressions (word splitting, JSON records, time)
* ``operators`` - reusable DataFrame operators (ordered scans, windows,
                  lateness, sessions, patterns, alerts, reports)
* ``sinks``     - writers: folders, labelled outputs, key-value upserts,
                  search bulk files, topic messages
* ``plans``     - the ready-made jobs, one function per job taking
                  ``(spark, tables_dir)``
* ``streaming`` - Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
