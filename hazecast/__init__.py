"""PM2.5 forecasting on Spark: from raw sensor readings to 24-hour AQI forecasts."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle executor-side helpers by value, so executors need NumPy and PyArrow
# but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
