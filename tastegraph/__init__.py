"""tastegraph: item-based collaborative filtering on Spark DataFrames.

From a rating log of (listener, artist, rating) it builds sparse listener and
artist matrices, a rating-weighted co-occurrence matrix, Pearson similarity
between artists and ranked recommendations for one listener set or for every
listener, plus id dictionaries and the text and SequenceFile layouts these
jobs exchange.
"""

__version__ = "0.1.0"
