"""Access analytics for object stores, built on PySpark.

Keyward evaluates a path-based access policy against inventories, logs and streams. It analyses access
but does not enforce it: anyone who can read the underlying files can bypass these filters.
"""

import sys

from pyspark import cloudpickle

from keyward.locations import Location, Locations
from keyward.policy import ACTIONS, Policy, PolicyError, Rule

__all__ = ["ACTIONS", "Location", "Locations", "Policy", "PolicyError", "Rule"]

# Pickle the few executor-side helpers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
