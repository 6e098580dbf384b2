"""Paragraph search and topic modelling for collections of saved web pages, on Spark."""

import sys

from pyspark import cloudpickle

from paraloom.options import FeatureOptions, JobOptions, TextOptions, TrainingOptions

__all__ = ["FeatureOptions", "JobOptions", "TextOptions", "TrainingOptions"]

# Serialize task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
