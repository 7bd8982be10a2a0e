"""cellscope: Spark-native analytics for mobile-subscriber feeds.

The package turns raw operator feeds into subscriber-level facts with plain
DataFrame plans:

* ``operators.quality`` validates subscriber ids and separates repeated records.
* ``operators.usage`` summarises each subscriber's traffic, active time,
  handset and most used services.
* ``operators.mobility`` turns location pings into stays and visits, and
  reports dwell time, transitions and presence.
* ``operators.audit`` checks raw feed lines: counts, samples, blank keys,
  repeated lines and reconciliation against lists delivered by others.
* ``sources``, ``sinks``, ``plans`` and ``streaming`` read feeds, write results
  and wire the operators into batch and incremental jobs.

Every function takes and returns DataFrames; only the job runners in ``plans``
and ``streaming`` trigger actions.
"""

__version__ = "0.1.0"
