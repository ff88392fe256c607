"""rinkframe: ice-hockey play-by-play analytics on Apache Spark.

Landed schedule and play-by-play JSON become a bronze payload table, validated
silver events and rosters, gold facts and KPI tables, serving views and a
data-quality audit trail.  Every operator is a lazy ``DataFrame -> DataFrame``
function built from Spark built-ins, so Catalyst plans the whole chain.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
