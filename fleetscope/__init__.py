"""fleetscope: Spark jobs over endpoint-security inventory.

The package reads landed inventory tables (hosts, host groups, installed
software, vulnerability findings, configuration assessments, an advisory
notice feed and raw API response pages), scopes and enriches them, answers
filtered and paged queries, summarises them per host and across the fleet,
and writes exports as JSON Lines, XML or one JSON document, flat or per host.

Layout:

* ``functions``  - column expressions (text cleaning, CPE names, predicates).
* ``sources``    - typed reads of landed tables, feeds, pages and exports.
* ``operators``  - DataFrame -> DataFrame operators (joins, filters, summaries).
* ``sinks``      - writers for JSON Lines, XML, documents and per-host folders.
* ``plans``      - whole jobs that read a folder of tables and run operators.
* ``streaming``  - Structured Streaming versions of the export and counters.
"""

__version__ = "0.1.0"
APP_NAME = "fleetscope"
