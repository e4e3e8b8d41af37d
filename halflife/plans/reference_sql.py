"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each statement reads the tables as views named after them and computes the
same result as the Spark job of the same name, by a plain, independent route:
window functions and joins instead of the operators' plans. Tests run both and
compare.
"""

from __future__ import annotations

WEEK_END_MS = 1773014400000
MID_WEEK_MS = 1772755200000
DAY_MS = 86_400_000
WEEK_START_MS = 1772409600000

# Bus records, one per identity, decoded: the value must be a JSON object;
# fields read as text; event_ts must be ISO-8601 with seconds and a zone.
DECODED_BUS = r"""
rec AS (
  SELECT topic, "partition", "offset", "timestamp" AS arrival, decode(value) AS v
  FROM bus_records
  QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
),
parsed AS (
  SELECT *, CASE WHEN v IS NOT NULL AND json_valid(v)
                 THEN json_type(CAST(v AS JSON)) = 'OBJECT' ELSE false END AS ok
  FROM rec
),
decoded AS (
  SELECT topic, "partition", "offset", arrival,
         CASE WHEN ok THEN json_extract_string(v, '$.user_id') END AS user_id,
         CASE WHEN ok THEN json_extract_string(v, '$.event_type') END AS event_type,
         CASE WHEN ok THEN json_extract_string(v, '$.category') END AS category,
         CASE WHEN ok THEN json_extract_string(v, '$.product_id') END AS product_id,
         CASE WHEN ok THEN json_extract_string(v, '$.event_ts') END AS ts_text,
         ok
  FROM parsed
),
weighted AS (
  SELECT topic, "partition", "offset", user_id, product_id, event_type,
         epoch_ms(arrival) AS arrival_ms,
         CAST(CASE event_type WHEN 'view' THEN 1.0 WHEN 'search' THEN 1.5
                              WHEN 'cart' THEN 4.0 WHEN 'purchase' THEN 8.0 ELSE 1.0 END AS DOUBLE) AS weight
  FROM decoded
  WHERE user_id IS NOT NULL AND product_id IS NOT NULL
)"""

CATALOG = """
cat_rows AS (SELECT DISTINCT product_id, title, category, price FROM products),
catalog AS (
  SELECT * FROM cat_rows
  WHERE product_id IN (SELECT product_id FROM cat_rows GROUP BY product_id HAVING count(*) = 1)
)"""

STATE = """
state AS (SELECT DISTINCT user_id, product_id, score, anchor_ms FROM affinity_state)"""


def _scores(as_of: int, half_life_ms: int) -> str:
    return f"""
scores AS (
  SELECT user_id, product_id,
         sum(weight * pow(0.5, ({as_of} - arrival_ms) / {float(half_life_ms)})) AS score
  FROM weighted WHERE arrival_ms <= {as_of}
  GROUP BY user_id, product_id
)"""


def _lists(source: str, updated_ms: int) -> str:
    """One row per user of ``source``: the ranked top 10 at or above 0.05."""
    return f"""
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM {source} WHERE score >= 0.05
),
users AS (SELECT DISTINCT user_id FROM {source}),
items AS (
  SELECT r.user_id, r.rank, r.product_id, c.title, c.price, round(r.score, 4) AS score
  FROM ranked r LEFT JOIN catalog c USING (product_id) WHERE r.rank <= 10
)
SELECT u.user_id,
       coalesce((SELECT list({{'product_id': i.product_id, 'title': i.title, 'price': i.price, 'score': i.score}}
                             ORDER BY i.rank)
                 FROM items i WHERE i.user_id = u.user_id), []) AS recs,
       CAST({updated_ms} AS DOUBLE) AS updated_ms
FROM users u"""


ENTRY_TOP_RECS_SHARED = """
WITH clicks AS (
  SELECT 'user-' || user_id AS user_id,
         json_extract_string(props, '$.k') AS product_id,
         epoch_ms(ts) AS ms,
         CAST(CASE event_type WHEN 'click' THEN 1.5 WHEN 'signup' THEN 4.0
                              WHEN 'purchase' THEN 8.0 ELSE 1.0 END AS DOUBLE) AS weight
  FROM events
), scores AS (
  SELECT user_id, product_id, sum(weight * pow(0.5, (1706659200000 - ms) / 259200000.0)) AS s
  FROM clicks WHERE ms <= 1706659200000 GROUP BY 1, 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY s DESC, product_id) AS rank
  FROM scores WHERE s >= 0.05
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, product_id, p_name AS title, p_retailprice AS price,
       round(s, 4) AS score
FROM ranked LEFT JOIN part ON product_id = CAST(p_partkey AS VARCHAR)
WHERE rank <= 10
"""

WEIGHTED_EVENTS = f"""
WITH {DECODED_BUS}
SELECT topic, "partition", "offset", user_id, product_id, event_type, arrival_ms, weight FROM weighted
"""

ISO_INSTANT = r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)"

DECODED_EVENTS = f"""
WITH {DECODED_BUS}
SELECT topic, "partition", "offset", timezone('UTC', arrival) AS arrival_ts,
       user_id, event_type, category, product_id,
       CASE WHEN regexp_full_match(ts_text, '{ISO_INSTANT}')
            THEN make_timestamp(epoch_ms(TRY_CAST(ts_text AS TIMESTAMPTZ)) * 1000) END AS event_ts
FROM decoded
"""

ACCEPTED_EVENTS = f"""
SELECT * FROM ({DECODED_EVENTS}) WHERE user_id IS NOT NULL
"""

SCORABLE_EVENTS = f"""
SELECT * FROM ({DECODED_EVENTS}) WHERE product_id IS NOT NULL
"""

SCORABLE_EVENT_KEYS = f"""
WITH {DECODED_BUS}
SELECT topic, "partition", "offset", user_id, event_type, category, product_id
FROM decoded WHERE product_id IS NOT NULL
"""

AFFINITY_SCORES = f"""
WITH {DECODED_BUS}, {_scores(WEEK_END_MS, DAY_MS)}
SELECT user_id, product_id, score FROM scores
"""

BUS_QUALITY_SUMMARY = """
WITH per_row AS (
  SELECT topic, "partition", "offset", decode(value) AS v FROM bus_records
), outcomes AS (
  SELECT topic, "partition", "offset",
         CASE WHEN v IS NULL OR NOT json_valid(v) THEN 'unparseable'
              WHEN json_type(CAST(v AS JSON)) <> 'OBJECT' THEN 'unparseable'
              WHEN json_extract_string(v, '$.user_id') IS NULL THEN 'no_user'
              WHEN json_extract_string(v, '$.product_id') IS NULL THEN 'no_product'
              ELSE 'scorable' END AS outcome
  FROM per_row
), per_record AS (
  SELECT topic, "partition", "offset", any_value(outcome) AS outcome, count(*) AS copies
  FROM outcomes GROUP BY ALL
)
SELECT outcome, count(*) AS records, CAST(sum(copies) AS BIGINT) AS deliveries
FROM per_record GROUP BY outcome
"""

QUARANTINED_RECORDS = f"""
WITH {DECODED_BUS}
SELECT d.topic, d."partition", d."offset", timezone('UTC', d.arrival) AS "timestamp",
       CASE WHEN NOT d.ok THEN 'unparseable' ELSE 'no_user' END AS reason,
       r.v AS raw_value
FROM decoded d JOIN rec r USING (topic, "partition", "offset")
WHERE NOT d.ok OR d.user_id IS NULL
"""

BUS_RECORDS_ONCE = """
SELECT key, value, topic, "partition", "offset", timezone('UTC', "timestamp") AS "timestamp"
FROM bus_records
QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
"""

QUARANTINE_KEYS = f"""
WITH {DECODED_BUS}
SELECT topic, "partition", "offset",
       CASE WHEN NOT ok THEN 'unparseable' ELSE 'no_user' END AS reason
FROM decoded WHERE NOT ok OR user_id IS NULL
"""

LOAD_CATALOG = f"""
WITH {CATALOG}
SELECT product_id, title, category, price FROM catalog
"""

CATALOG_CONFLICTS = """
WITH cat_rows AS (SELECT DISTINCT product_id, title, category, price FROM products)
SELECT product_id, title, category, price FROM products
WHERE product_id IN (SELECT product_id FROM cat_rows GROUP BY product_id HAVING count(*) > 1)
"""

CATEGORY_INDEX = f"""
WITH {CATALOG}
SELECT category, list(product_id ORDER BY product_id) AS product_ids
FROM catalog WHERE category IS NOT NULL GROUP BY category
"""

DECAYED_STATE = f"""
WITH {STATE}
SELECT user_id, product_id,
       score * pow(0.5, greatest(0, {MID_WEEK_MS} - anchor_ms) / {float(DAY_MS)}) AS score,
       greatest(anchor_ms, {MID_WEEK_MS}) AS anchor_ms
FROM state
"""

PRUNED_STATE = f"""
SELECT * FROM ({DECAYED_STATE}) WHERE score >= 0.05
"""

CAPPED_STATE = f"""
SELECT user_id, product_id, score, anchor_ms FROM ({DECAYED_STATE})
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 50
"""

ENRICHED_STATE = f"""
WITH {STATE}, {CATALOG}
SELECT s.user_id, s.product_id, s.score, c.title, c.price
FROM state s LEFT JOIN catalog c USING (product_id)
"""

INCREMENTAL_UPDATE = f"""
WITH {DECODED_BUS}, {STATE},
parts AS (
  SELECT user_id, product_id,
         score * pow(0.5, greatest(0, {WEEK_END_MS} - anchor_ms) / {float(DAY_MS)}) AS score
  FROM state
  UNION ALL
  SELECT user_id, product_id, weight * pow(0.5, ({WEEK_END_MS} - arrival_ms) / {float(DAY_MS)})
  FROM weighted WHERE arrival_ms > {WEEK_END_MS - DAY_MS} AND arrival_ms <= {WEEK_END_MS}
),
summed AS (SELECT user_id, product_id, sum(score) AS score FROM parts GROUP BY ALL)
SELECT user_id, product_id, score, CAST({WEEK_END_MS} AS BIGINT) AS anchor_ms
FROM summed WHERE score >= 0.05
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 50
"""

BOOTSTRAP_STATE = f"""
WITH {DECODED_BUS}, {_scores(WEEK_END_MS, DAY_MS)}
SELECT user_id, product_id, score, CAST({WEEK_END_MS} AS BIGINT) AS anchor_ms
FROM scores WHERE score >= 0.05
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 50
"""


def _replay_by_day() -> str:
    steps = []
    prev = None
    for d in range(1, 8):
        end = WEEK_START_MS + DAY_MS * d
        start = end - DAY_MS
        old = (
            f"SELECT user_id, product_id, score * pow(0.5, ({end} - anchor_ms) / {float(DAY_MS)}) AS score FROM {prev}"
            if prev
            else None
        )
        new = (
            f"SELECT user_id, product_id, weight * pow(0.5, ({end} - arrival_ms) / {float(DAY_MS)}) AS score "
            f"FROM weighted WHERE arrival_ms > {start} AND arrival_ms <= {end}"
        )
        parts = f"{old} UNION ALL {new}" if old else new
        steps.append(
            f"""day{d} AS (
  SELECT user_id, product_id, score, CAST({end} AS BIGINT) AS anchor_ms FROM (
    SELECT user_id, product_id, sum(score) AS score FROM ({parts}) GROUP BY ALL
  ) WHERE score >= 0.05
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) <= 50
)"""
        )
        prev = f"day{d}"
    return f"WITH {DECODED_BUS},\n" + ",\n".join(steps) + "\nSELECT * FROM day7\n"


REPLAY_BY_DAY = _replay_by_day()

TOP_N_REC_LISTS = f"""
WITH {DECODED_BUS}, {CATALOG}, {_scores(WEEK_END_MS, DAY_MS)}, {_lists("scores", WEEK_END_MS)}
"""

BATCH_TOP_RECS = f"""
WITH {DECODED_BUS}, {CATALOG}, {_scores(WEEK_END_MS, DAY_MS)},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM scores WHERE score >= 0.05
)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.product_id, c.title, c.price, round(r.score, 4) AS score
FROM ranked r LEFT JOIN catalog c USING (product_id) WHERE r.rank <= 10
"""

STATE_TOP_N_LISTS = f"""
WITH {STATE}, {CATALOG},
aged AS (
  SELECT user_id, product_id,
         score * pow(0.5, greatest(0, {WEEK_END_MS} - anchor_ms) / {float(DAY_MS)}) AS score
  FROM state
), {_lists("aged", WEEK_END_MS)}
"""

LATEST_WRITE = """
u AS (SELECT DISTINCT user_id, recs, updated_ms, batch_id FROM rec_updates)"""

MERGED_SERVING = f"""
WITH {LATEST_WRITE}
SELECT user_id, recs, updated_ms FROM u
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, updated_ms DESC) = 1
  AND len(recs) > 0
"""

COMPACTED_CHANGELOG = f"""
WITH {LATEST_WRITE}
SELECT user_id, batch_id, recs, updated_ms FROM u
QUALIFY row_number() OVER (PARTITION BY user_id, batch_id ORDER BY updated_ms DESC) = 1
"""

SNAPSHOT_AT = f"""
WITH {LATEST_WRITE}
SELECT user_id, recs, updated_ms FROM (
  SELECT * FROM u WHERE updated_ms <= 1772712000000
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, updated_ms DESC) = 1
) WHERE len(recs) > 0 AND updated_ms + 1800000 > 1772712000000
"""

SERVED_FOR_REQUESTS = f"""
WITH {LATEST_WRITE},
q AS (
  SELECT request_id, user_id, CAST(epoch_ms(request_ts) AS DOUBLE) AS t, coalesce(top_n, 10) AS n
  FROM rec_requests WHERE user_id IS NOT NULL AND coalesce(top_n, 10) > 0
),
latest AS (
  SELECT q.request_id, q.user_id, q.t, q.n, u.recs, u.updated_ms
  FROM q JOIN u ON u.user_id = q.user_id AND u.updated_ms <= q.t
  QUALIFY row_number() OVER (PARTITION BY q.request_id ORDER BY u.batch_id DESC, u.updated_ms DESC) = 1
),
live AS (SELECT * FROM latest WHERE len(recs) > 0 AND updated_ms + 1800000 > t),
items AS (
  SELECT request_id, user_id, n, unnest(recs, recursive := true) FROM live
),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, product_id DESC) AS position
  FROM items
)
SELECT request_id, user_id, CAST(position AS INTEGER) AS position, product_id,
       nullif(coalesce(title, ''), '') AS title, price, score
FROM ordered WHERE position <= n
"""

FINAL_EVENT_CLOCK_LISTS = f"""
WITH {DECODED_BUS},
clock AS (SELECT user_id, max(arrival_ms) AS t_u FROM weighted GROUP BY user_id),
sums AS (
  SELECT w.user_id, w.product_id, sum(w.weight * pow(0.5, (c.t_u - w.arrival_ms) / 120000.0)) AS score
  FROM weighted w JOIN clock c USING (user_id) GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product_id) AS rank
  FROM sums WHERE score >= 0.05
)
SELECT c.user_id, CAST(c.t_u AS DOUBLE) AS updated_ms,
       coalesce((SELECT list({{'product_id': r.product_id, 'score': round(r.score, 4)}} ORDER BY r.rank)
                 FROM ranked r WHERE r.user_id = c.user_id AND r.rank <= 10), []) AS recs
FROM clock c
"""


STORE_ROWS = f"""
WITH {LATEST_WRITE}
SELECT user_id, batch_id, updated_ms,
       'recs:{{' || user_id || '}}' AS key,
       'recs:{{' || user_id || '}}:meta' AS meta_key,
       map_from_entries(list_transform(recs, lambda r: struct_pack(k := r.product_id, v := r.score))) AS scores,
       map_from_entries(list_transform(recs, lambda r: struct_pack(
           k := r.product_id,
           v := coalesce(r.title, '') || '|' || coalesce(CAST(r.price AS VARCHAR), '')))) AS meta
FROM u
"""

STORE_COMMANDS = f"""
WITH store_rows AS ({STORE_ROWS}),
typed AS (
  SELECT *, CAST(NULL AS MAP(VARCHAR, DOUBLE)) AS no_scores, CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS no_meta,
         CAST(NULL AS INTEGER) AS no_ttl
  FROM store_rows
),
listed AS (
  SELECT user_id, batch_id, updated_ms,
         CASE WHEN cardinality(scores) = 0 THEN [
           struct_pack(seq := 1, command := 'DEL', target_keys := [key, meta_key], scores := no_scores, meta := no_meta, ttl_s := no_ttl)
         ] ELSE [
           struct_pack(seq := 1, command := 'DEL', target_keys := [key, meta_key], scores := no_scores, meta := no_meta, ttl_s := no_ttl),
           struct_pack(seq := 2, command := 'ZADD', target_keys := [key], scores := scores, meta := no_meta, ttl_s := no_ttl),
           struct_pack(seq := 3, command := 'HSET', target_keys := [meta_key], scores := no_scores, meta := meta, ttl_s := no_ttl),
           struct_pack(seq := 4, command := 'EXPIRE', target_keys := [key], scores := no_scores, meta := no_meta, ttl_s := CAST(30 AS INTEGER)),
           struct_pack(seq := 5, command := 'EXPIRE', target_keys := [meta_key], scores := no_scores, meta := no_meta, ttl_s := CAST(30 AS INTEGER))
         ] END AS cmds
  FROM typed
),
flat AS (SELECT user_id, batch_id, updated_ms, unnest(cmds) AS c FROM listed)
SELECT user_id, batch_id, updated_ms, CAST(c.seq AS INTEGER) AS seq, c.command AS command,
       c.target_keys AS target_keys, c.scores AS scores, c.meta AS meta, c.ttl_s AS ttl_s
FROM flat
"""


ENCODED_EVENTS = f"""
WITH events AS ({DECODED_EVENTS})
SELECT topic, "partition", "offset", user_id AS key,
       '{{' || concat_ws(',',
           '"user_id":' || to_json(user_id),
           CASE WHEN event_type IS NOT NULL THEN '"event_type":' || to_json(event_type) END,
           CASE WHEN category IS NOT NULL THEN '"category":' || to_json(category) END,
           CASE WHEN product_id IS NOT NULL THEN '"product_id":' || to_json(product_id) END,
           CASE WHEN event_ts IS NOT NULL THEN '"event_ts":"' || strftime(event_ts, '%Y-%m-%dT%H:%M:%S.%gZ') || '"' END
       ) || '}}' AS value
FROM events WHERE user_id IS NOT NULL
"""

ENRICHED_FINAL_LISTS = f"""
WITH {CATALOG}, final AS ({FINAL_EVENT_CLOCK_LISTS}),
items AS (
  SELECT f.user_id, f.updated_ms, i.pos, i.r.product_id AS product_id, i.r.score AS score
  FROM final f, LATERAL (SELECT unnest(f.recs) AS r, generate_subscripts(f.recs, 1) AS pos) i
)
SELECT f.user_id, f.updated_ms,
       coalesce((SELECT list({{'product_id': it.product_id, 'title': c.title, 'price': c.price, 'score': it.score}} ORDER BY it.pos)
                 FROM items it LEFT JOIN catalog c USING (product_id) WHERE it.user_id = f.user_id), []) AS recs
FROM final f
"""


PUBLISHED_RECORDS = f"""
SELECT key, value FROM ({ENCODED_EVENTS})
"""


SIMILAR_PRODUCTS = f"""WITH {DECODED_BUS}, {CATALOG.strip()},
touch AS (SELECT DISTINCT user_id, product_id FROM weighted),
users AS (SELECT product_id, count(*) AS n FROM touch GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS similar_id, count(*) AS shared_users
  FROM touch a JOIN touch b ON a.user_id = b.user_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2
),
rated AS (
  SELECT p.*, p.shared_users / (a.n + b.n - p.shared_users) AS similarity
  FROM pairs p JOIN users a ON a.product_id = p.product_id JOIN users b ON b.product_id = p.similar_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, similar_id) AS rank FROM rated
)
SELECT r.product_id, r.rank, r.similar_id, c.title, c.price, r.shared_users, r.similarity
FROM ranked r LEFT JOIN catalog c ON c.product_id = r.similar_id WHERE rank <= 10"""

HALF_LIFE_BACKTEST = f"""WITH {DECODED_BUS},
setting AS (
  SELECT h.s AS half_life_s, epoch_ms(d.day * {DAY_MS} + {WEEK_START_MS}) AS cut_ts, d.day * {DAY_MS} + {WEEK_START_MS} AS cut
  FROM (VALUES (120), (3600), (86400), (259200)) h(s), range(1, 7) d(day)
),
want AS (
  SELECT DISTINCT half_life_s, cut, user_id, product_id FROM setting JOIN weighted
  ON event_type IN ('cart', 'purchase') AND arrival_ms > cut AND arrival_ms <= cut + {DAY_MS}
),
score AS (
  SELECT half_life_s, cut, user_id, product_id, sum(weight * pow(0.5, (cut - arrival_ms) / (half_life_s * 1000.0))) AS score
  FROM setting JOIN weighted ON arrival_ms <= cut GROUP BY ALL HAVING score >= 0.05
),
listed AS (
  SELECT * FROM score
  QUALIFY row_number() OVER (PARTITION BY half_life_s, cut, user_id ORDER BY score DESC, product_id) <= 10
),
placed AS (
  SELECT *, row_number() OVER (PARTITION BY half_life_s, cut, user_id ORDER BY score DESC, product_id) AS rank FROM listed
),
per_user AS (
  SELECT half_life_s, cut, user_id, count(*) AS wants, count(rank) AS hits, coalesce(1 / min(rank), 0) AS reciprocal
  FROM want LEFT JOIN placed USING (half_life_s, cut, user_id, product_id) GROUP BY ALL
)
SELECT half_life_s, cut_ts, count(user_id) AS users, count(*) FILTER (hits > 0) AS hit_users,
       coalesce(sum(wants), 0) AS wants, coalesce(sum(hits), 0) AS hits, avg(reciprocal) AS mrr
FROM setting LEFT JOIN per_user USING (half_life_s, cut) GROUP BY ALL"""

STORE_LOAD_BY_MINUTE = """WITH once AS (SELECT DISTINCT * FROM rec_updates),
command AS (SELECT updated_ms, CASE WHEN len(recs) > 0 THEN 5 ELSE 1 END AS n FROM once),
per_second AS (SELECT floor(updated_ms / 1000) AS second, sum(n) AS n FROM command GROUP BY ALL),
load AS (SELECT floor(second / 60) * 60000 AS minute, sum(n) AS commands, max(n) AS peak_per_s FROM per_second GROUP BY ALL),
held AS (
  SELECT minute, user_id, arg_max(struct_pack(n := len(recs), at := updated_ms), struct_pack(b := batch_id, u := updated_ms)) AS last
  FROM load JOIN once ON updated_ms <= minute + 60000 GROUP BY ALL
),
live AS (SELECT minute, count(*) AS n FROM held WHERE last.n > 0 AND last.at + 1800000 > minute + 60000 GROUP BY ALL)
SELECT epoch_ms(CAST(minute AS BIGINT)) AS minute_ts, commands, peak_per_s, coalesce(live.n, 0) AS live_users
FROM load LEFT JOIN live USING (minute)"""

COMPACTED_SERVING_TABLE = f"""WITH last AS (
  SELECT user_id, recs, updated_ms, batch_id FROM rec_updates
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, updated_ms DESC) = 1
)
SELECT * FROM last WHERE len(recs) > 0 OR updated_ms >= {WEEK_END_MS - DAY_MS}"""


def reference_queries() -> dict[str, str]:
    """Query name to reference SQL."""
    return {
        "entry_top_recs_shared": ENTRY_TOP_RECS_SHARED,
        "read_bus_records": BUS_RECORDS_ONCE,
        "quarantine_bad_records": QUARANTINED_RECORDS,
        "serving_rows": STORE_ROWS,
        "encode_events": ENCODED_EVENTS,
        "publish_events_to_bus": PUBLISHED_RECORDS,
        "stream_enriched_changelog": ENRICHED_FINAL_LISTS,
        "kv_sink_batched_commands": STORE_COMMANDS,
        "stream_changelog_to_store": STORE_COMMANDS,
        "decode_bus_events": DECODED_EVENTS,
        "scorable_events": SCORABLE_EVENTS,
        "land_bus_batch_merge": ACCEPTED_EVENTS,
        "land_bus_stream_to_table": ACCEPTED_EVENTS,
        "weighted_events": WEIGHTED_EVENTS,
        "affinity_scores": AFFINITY_SCORES,
        "stream_affinity_scores": AFFINITY_SCORES,
        "bus_quality_summary": BUS_QUALITY_SUMMARY,
        "load_catalog": LOAD_CATALOG,
        "catalog_conflicts": CATALOG_CONFLICTS,
        "category_index": CATEGORY_INDEX,
        "decay_state_to_time": DECAYED_STATE,
        "prune_faded_state": PRUNED_STATE,
        "cap_tracked_products": CAPPED_STATE,
        "enrich_ranked_with_catalog": ENRICHED_STATE,
        "affinity_incremental_update": INCREMENTAL_UPDATE,
        "bootstrap_affinity_state": BOOTSTRAP_STATE,
        "affinity_replay_in_batches": REPLAY_BY_DAY,
        "top_n_rec_lists": TOP_N_REC_LISTS,
        "batch_top_recs": BATCH_TOP_RECS,
        "state_top_n_lists": STATE_TOP_N_LISTS,
        "merge_recs_into_serving_table": MERGED_SERVING,
        "stream_merge_serving_table": MERGED_SERVING,
        "compact_rec_updates_per_batch": COMPACTED_CHANGELOG,
        "serving_snapshot_at": SNAPSHOT_AT,
        "serve_recs_for_requests": SERVED_FOR_REQUESTS,
        "similar_products": SIMILAR_PRODUCTS,
        "half_life_backtest": HALF_LIFE_BACKTEST,
        "store_load_by_minute": STORE_LOAD_BY_MINUTE,
        "serving_table_compaction": COMPACTED_SERVING_TABLE,
        "stream_affinity_updates": FINAL_EVENT_CLOCK_LISTS,
        "stream_restart_from_checkpoint": FINAL_EVENT_CLOCK_LISTS,
    }


# Statements that check a subset of a query's columns (the keys and text
# columns), for queries whose full rows hold timestamps.
KEY_CHECKS = {
    "scorable_events": SCORABLE_EVENT_KEYS,
    "quarantine_bad_records": QUARANTINE_KEYS,
}
