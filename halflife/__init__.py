"""halflife: clickstream recommendations on Spark.

Click events are weighted by intent, decayed exponentially with a half-life into
per-user product affinity scores, ranked into each user's top products,
enriched from the catalog and published to tables or a key-value store. The
same scoring runs as batch DataFrame jobs, as incremental snapshot updates and
as a stateful Structured Streaming query with bounded state.

Modules:

- ``config``: the scoring parameters (weights, half-life, floor, cap, top n).
- ``sources``: the message bus (Kafka options, batch and stream reads), the
  product catalog and table loading.
- ``functions``: column expressions shared by the operators (weights, decay,
  rounding, timestamp parsing and formatting, hashing).
- ``operators``: DataFrame to DataFrame operators (decode, affinity, ranking,
  serving, synthetic traffic, per-event replay).
- ``streaming``: the stateful scorer and the streaming jobs.
- ``sinks``: the key-value store writer and serving-table merges.
- ``plans``: end-to-end jobs that read the tables of a folder and return the
  result DataFrame.
"""

from halflife.config import ScoringConfig

__all__ = ["ScoringConfig"]
