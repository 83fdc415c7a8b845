"""K-means clustering of states, readings or any other entities.

The modules, in pipeline order:

1. ``features`` builds one vector per entity and feature set.
2. ``scaling`` computes standardization statistics, producing a ``FeatureSpace``.
3. ``starts`` selects initial centres and ``kmeans`` fits any number of models at once.
4. ``groups`` numbers, labels and summarizes the clusters.
5. ``silhouette``, ``agreement`` and ``selection`` score and compare the models.

The number of entities is unbounded, so they stay distributed. The data collected to the driver
does not grow with the entity count.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks call by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
