"""dosewise: Spark-native analytics for vaccination-campaign records.

The package is organised as

* ``schema``     - column names, declared types and the code lists the reports use;
* ``sources``    - readers for the record tables and for raw CSV export lines;
* ``functions``  - reusable column expressions (zones, dose totals, lags, months);
* ``operators``  - DataFrame -> DataFrame building blocks (current versions,
                   deterministic top-k, most-frequent value, eligibility filters);
* ``plans``      - the reports and analyses, each a lazy DataFrame;
* ``sinks``      - document-collection and partitioned-table writers;
* ``jobs``       - end-to-end batch jobs that compute and publish reports;
* ``streaming``  - Structured Streaming versions of the incremental jobs.

Every function takes a ``SparkSession`` or ``DataFrame`` from the caller and
returns a lazy ``DataFrame``; nothing collects rows to the driver.
"""

__version__ = "0.1.0"
