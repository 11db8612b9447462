"""postlens: social-post performance analytics on Spark.

Collected posts (saved pages, CSV files or a typed history table) are cleaned,
enriched with engagement, hashtag and timing features, labelled against exact
90th percentiles, summarised into KPI tables and segmented with density
clustering. Every step is a DataFrame-to-DataFrame function.
"""

__version__ = "0.1.0"
