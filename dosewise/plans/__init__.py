"""Reports and analyses as lazy DataFrames.

* ``reports`` / ``report_sql`` - the seven campaign reports (DataFrame and SQL forms);
* ``profiles`` - value profiles of the raw records;
* ``quality`` - record checks;
* ``daily`` - dose series over current records;
* ``supply`` - coverage, deliveries, stock and sites;
* ``estimates`` - approximate and sampled estimates;
* ``models`` - raking, growth curves, forecasts and clusters;
* ``feeds`` - readers of raw export lines.

Each module also holds the expected-result SQL of its queries as ``*_SQL``
constants, used by the tests.
"""
