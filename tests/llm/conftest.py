"""Library functions travel with their tasks, so the tests need no installed package."""

from pyspark.cloudpickle import register_pickle_by_value

import payline

register_pickle_by_value(payline)
