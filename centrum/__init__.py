"""centrum: k-means clustering of flight records on Spark.

The package turns raw flight deliveries into validated, scaled feature
points, draws reproducible initial centres, fits one or many k-means runs in
shared passes over the data, scores and compares the runs, and reads and
writes the text formats the clustering jobs exchange.  A word count and its
streaming and approximate variants sit beside it.

Every operator takes and returns DataFrames.  Points stay on the executors;
only centres (k x d numbers per run) and small statistics reach the driver.
"""

from centrum.schema import FEATURES

__all__ = ["FEATURES"]
