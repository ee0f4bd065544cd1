"""cargoscope: supply-chain analytics on Spark.

Shipment KPIs, supplier scorecards, inventory health, disruption impact,
data-quality reports, statistics, cost projections, Spark ML pipelines and
tracking-feed streams, each written as DataFrame functions that Spark plans
and distributes.
"""

__version__ = "0.1.0"
