"""Training, tuning and inference for the forecaster: gradient-boosted trees with Tweedie loss."""

from pyspark import cloudpickle

from peakcast.models import params, trees

# These modules run inside tasks. Pickle them by value so executors don't need the package installed.
for _module in (params, trees):
    cloudpickle.register_pickle_by_value(_module)
