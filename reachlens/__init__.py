"""reachlens: Spark jobs for creator and influencer marketing analytics.

The library turns three kinds of raw marketing data into reports:

* nested web-analytics events (daily and intraday shards) into daily creator
  traffic, sessions, purchases and revenue;
* weekly ad-report workbooks into per-ad daily paid facts with the creator
  resolved from the ad name, plus spend / value / ROAS summaries;
* weekly social-post exports into a tiered creator-post snapshot that keeps
  hand-entered product tags across refreshes, plus post-metric history.

Every transform is a function from DataFrames to a lazy DataFrame, so Catalyst
plans the whole job; ``reachlens.plans`` holds the jobs and
``reachlens.sources`` / ``reachlens.sinks`` the readers and writers.
"""

__version__ = "0.1.0"
