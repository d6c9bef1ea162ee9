"""cityblotter: clean, profile and count public-safety records with Spark.

The library works on three raw text exports (police complaints, city service
requests and crime incidents) plus two small lookups (borough population and
offence code names).  Every job is a function from DataFrame to DataFrame built
from Spark SQL expressions, so Catalyst prunes columns, pushes filters into the
scan and aggregates partially before any shuffle.

Layout:

* ``sources``   - reading exports by position or by header, dropping header copies,
                  and writing CSV, text and JSON Lines sinks.
* ``functions`` - column expressions: blank tests, type tags, validity rules,
                  calendar and clock parsing, location classes.
* ``operators`` - table jobs: annotate, clean, quarantine, count, rank, detect
                  repeats, time series, sketches, spatial clustering, models.
* ``plans``     - the named queries, each a function ``(spark, data_dir)``.
* ``streaming`` - incremental cleaning and running counts over arriving files.
"""

__version__ = "0.1.0"
