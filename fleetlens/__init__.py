"""fleetlens: fleet fuel, speeding, load and repair analytics on Apache Spark.

Raw fleet feeds (fuel readings, speeding alerts, route sheets, driving-score
sheets, repair orders and fuel-card logs) are cleaned into typed tables and
turned into reports: consumption and cost, an efficiency index that compares
every unit with the others of its model, load productivity, speeding
hotspots, forecasts with deviation alerts and data-quality checks.

Layout:

* ``fleetlens.functions``: column expressions (plate keys, number and date
  rules, rounding, peer scores, polynomial trends, row numbering);
* ``fleetlens.sources``: raw feed readers, cleaning jobs, the table store;
* ``fleetlens.operators``: DataFrame-to-DataFrame report operators;
* ``fleetlens.plans``: named jobs over a folder of raw feeds;
* ``fleetlens.streaming``: the streaming versions of two feeds.
"""

__version__ = "0.1.0"
