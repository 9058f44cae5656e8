"""tarmac: flight, airport and weather data jobs on Apache Spark.

Cleans scraped flight, weather, statistics and departure-board feeds into
typed tables, extracts records from stored web pages, and delivers results
to files, databases and message streams, as DataFrame plans.
"""

import sys

from pyspark import cloudpickle

# Ship this package's code with the tasks by value, so executors do not need
# it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
