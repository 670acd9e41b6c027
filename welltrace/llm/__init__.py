"""Jobs that prepare text for training language models.

The functions of this subpackage travel to the executors with each job, so
only the driver needs the package on its path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
