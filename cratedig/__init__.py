"""cratedig: a Spark-native catalog and analytics engine for record collections.

Raw feeds of albums, tracks, pressings (editions), members, owned copies and
wishlists are normalised into an eight-table catalog, validated in bulk, and
queried by reports on running times, genres, collections and swaps. Every
operator is a DataFrame transformation, so Catalyst plans it and Spark runs it
partitioned across the cluster.
"""

__version__ = "0.1.0"
