"""tidemark: Spark jobs that relate social text and news to minute price bars.

The package cleans and aligns three feeds (minute bars, social posts, news
articles), turns text into sparse TF-IDF features, scores and stacks next-bar
price models, and ingests the raw post stream with Structured Streaming.
Every job is a function from DataFrames (or table folders) to DataFrames.
"""

import sys

from pyspark import cloudpickle

# Python UDFs defined in this package travel to the workers by value, so the
# executors need no installed copy of the package (no --py-files step).
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["session"]
