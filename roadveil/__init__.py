"""Privacy filtering of connected-vehicle safety messages on Spark.

The package turns raw JSON Basic Safety Messages into published, redacted
documents: it validates each message, suppresses those outside a speed band or
a road geofence, redacts identifiers and configured nested fields, and reports
what was kept and why.  It also prepares the road maps behind the geofence.

Sub-packages:

* ``sources``   - readers and writers: message topics, JSON-lines files,
                  shape-file maps, legacy CSV logs and archived layouts.
* ``functions`` - Column-level helpers: sphere geometry and variant probes.
* ``operators`` - DataFrame-in, DataFrame-out operators (validation,
                  geofence joins, redaction, road-map jobs, reports).
* ``plans``     - whole jobs composed from operators, one per report or
                  published product.
* ``streaming`` - the same jobs as Structured Streaming queries.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
