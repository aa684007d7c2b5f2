"""unitflow: supply-chain and inventory analytics on Spark.

Serialised units are produced at factories, pulled down a warehouse tree with
a markup per hop, sold and sometimes returned.  The library replays logs of
such commands as Spark jobs and derives stock, unit state, a transaction
ledger, sales, returns, reports and data-quality audits from them.

The few Python functions that run inside Spark tasks (the admission fold and
the loop simulation) are shipped by value, so executors need no copy of the
package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
