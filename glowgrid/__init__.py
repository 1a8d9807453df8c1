"""glowgrid: street-lamp telemetry analytics on Spark DataFrames.

Raw device messages become deduplicated, typed readings; readings feed an
archive, a dirty-record quarantine, routed detail tables, a per-road device
census and regional reports.  Sensor text streams feed windowed aggregates,
keyed alerts and joins; a captured change log of the manager table is folded
into the current table.  Everything is expressed as DataFrame plans so that
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
