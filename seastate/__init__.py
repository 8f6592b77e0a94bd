"""Marine observation and forecast analytics on Apache Spark.

The package turns landed buoy text feeds and wave-forecast JSON responses into
append-only bronze tables, keeps the latest version of every record (silver),
derives readable marts (local times, feet, Fahrenheit, compass labels, lead
times) and measures how wrong each forecast was at each lead time.

Every transformation is a ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own operators, so Catalyst plans one job per query
and nothing is collected to the driver.
"""

__version__ = "0.1.0"
