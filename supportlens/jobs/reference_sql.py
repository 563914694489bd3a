"""Reference SQL (DuckDB dialect) stating what relational jobs return.

Each constant is an independent formulation of one job's result over the
raw tables registered as views by name; tests compare the Spark jobs with
them. Instants are compared as naive UTC timestamps.
"""

# The default subject of one-customer lookups: the most frequent stored name.
_MOST_FREQUENT_NAME = """
  (SELECT name FROM interactions WHERE name IS NOT NULL
   GROUP BY name ORDER BY count(*) DESC, name ASC LIMIT 1)
"""

ORDER_HISTORY_OF_TOP_NAME_SQL = f"""
SELECT CAST(count(DISTINCT interaction_id) AS INTEGER) AS returns_last_12_months,
       issue_category, current_date AS todays_date
FROM interactions WHERE name = {_MOST_FREQUENT_NAME}
GROUP BY issue_category
"""

LATEST_INTERACTION_SQL = """
SELECT CAST(timezone('UTC', date_time) AS DATE) AS purchase_date,
       issue_category, issue_description, name
FROM interactions WHERE date_time IS NOT NULL
ORDER BY date_time DESC, interaction_id ASC LIMIT 1
"""

CURRENT_RETURN_POLICY_SQL = """
SELECT policy, policy_details, last_updated, window_days, defect_window_days, restocking_fee
FROM policies
WHERE policy = 'Device Return and Exchange Policy' AND last_updated IS NOT NULL
ORDER BY last_updated DESC, policy_details ASC LIMIT 1
"""

INTERACTIONS_OF_TOP_NAME_SQL = f"""
SELECT interaction_id, customer_id, name, timezone('UTC', date_time) AS date_time,
       issue_category, issue_description, channel, timezone('UTC', ingested_at) AS ingested_at
FROM interactions WHERE name = {_MOST_FREQUENT_NAME}
"""

INTERACTION_PURCHASE_DATES_SQL = """
SELECT interaction_id, CAST(timezone('UTC', date_time) AS DATE) AS purchase_date,
       issue_category, issue_description, name
FROM interactions
"""

INTERACTIONS_WITH_TODAY_SQL = """
SELECT interaction_id, name, current_date AS todays_date FROM interactions
"""

FIRST_TEN_INTERACTIONS_SQL = """
SELECT interaction_id, name, issue_description FROM interactions
ORDER BY interaction_id LIMIT 10
"""

LATEST_INTERACTION_PER_NAME_SQL = """
SELECT name, interaction_id, timezone('UTC', date_time) AS date_time, issue_category,
       issue_description
FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY date_time DESC,
                                   interaction_id ASC) AS rn
      FROM interactions WHERE name IS NOT NULL AND date_time IS NOT NULL)
WHERE rn = 1
"""

ORDER_HISTORY_PER_NAME_SQL = """
SELECT name, issue_category, CAST(count(DISTINCT interaction_id) AS INTEGER)
       AS returns_last_12_months, current_date AS todays_date
FROM interactions WHERE name IS NOT NULL
GROUP BY name, issue_category
"""

TRAILING_RETURNS_PER_NAME_SQL = """
WITH p AS (SELECT max(CAST(timezone('UTC', date_time) AS DATE)) AS as_of FROM interactions),
u AS (
  SELECT DISTINCT interaction_id, name, issue_category
  FROM interactions, p
  WHERE name IS NOT NULL AND date_time IS NOT NULL
    AND CAST(timezone('UTC', date_time) AS DATE) > p.as_of - INTERVAL 12 MONTH
    AND CAST(timezone('UTC', date_time) AS DATE) <= p.as_of)
SELECT name, count(*) AS interactions,
       count(*) FILTER (WHERE lower(trim(issue_category)) = 'return') AS returns
FROM u GROUP BY name
"""

POLICY_IN_FORCE_PER_REQUEST_SQL = """
WITH v AS (
  SELECT last_updated, window_days, defect_window_days, restocking_fee
  FROM (SELECT *, row_number() OVER (PARTITION BY last_updated ORDER BY policy_details) AS rn
        FROM policies
        WHERE policy = 'Device Return and Exchange Policy' AND last_updated IS NOT NULL)
  WHERE rn = 1),
r AS (SELECT DISTINCT request_id, requested_at,
             CAST(timezone('UTC', requested_at) AS DATE) AS day FROM return_requests)
SELECT r.request_id, timezone('UTC', r.requested_at) AS requested_at,
       v.last_updated AS policy_last_updated, v.window_days, v.defect_window_days,
       v.restocking_fee
FROM r ASOF LEFT JOIN v ON r.day >= v.last_updated
"""

CUSTOMER_CONTEXT_SQL = """
WITH i AS (SELECT DISTINCT interaction_id, customer_id, date_time, issue_category
           FROM interactions WHERE customer_id IS NOT NULL),
c AS (SELECT customer_id, count(*) AS interactions FROM i GROUP BY customer_id),
lt AS (SELECT customer_id, interaction_id, date_time, issue_category
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                          ORDER BY date_time DESC, interaction_id ASC) AS rn
             FROM i WHERE date_time IS NOT NULL) WHERE rn = 1),
cc AS (SELECT customer_id, list({'category': category, 'n': n} ORDER BY category) AS counts
       FROM (SELECT customer_id, coalesce(lower(trim(issue_category)), 'unknown') AS category,
                    count(*) AS n FROM i GROUP BY ALL)
       GROUP BY customer_id),
rq AS (SELECT customer_id, request_id, requested_at
       FROM (SELECT *, row_number() OVER (PARTITION BY customer_id
                                          ORDER BY requested_at DESC, request_id DESC) AS rn
             FROM (SELECT DISTINCT request_id, customer_id, requested_at FROM return_requests))
       WHERE rn = 1)
SELECT s.customer_id, s.full_name, coalesce(c.interactions, 0) AS interactions,
       lt.interaction_id AS latest_interaction_id, timezone('UTC', lt.date_time) AS latest_at,
       lt.issue_category AS latest_category, coalesce(cc.counts, []) AS category_counts,
       rq.request_id AS latest_request_id, timezone('UTC', rq.requested_at) AS latest_request_at
FROM subscribers s
LEFT JOIN c USING (customer_id) LEFT JOIN lt USING (customer_id)
LEFT JOIN cc USING (customer_id) LEFT JOIN rq USING (customer_id)
"""

_AGENTS = """
  (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY span_id) AS copy FROM spans
                  WHERE kind = 'AGENT') WHERE copy = 1)
"""

DAILY_ASSISTANT_METRICS_SQL = f"""
SELECT CAST(timezone('UTC', start_ts) AS DATE) AS day, version, count(*) AS requests,
       count(DISTINCT user_id) AS users,
       quantile_cont((epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0, 0.5) AS p50_ms,
       quantile_cont((epoch_us(end_ts) - epoch_us(start_ts)) / 1000.0, 0.95) AS p95_ms,
       coalesce(sum(tokens), 0) AS tokens,
       CASE WHEN count(status) > 0 THEN
         (count(*) FILTER (WHERE status = 'ERROR')) / count(status) END AS error_rate
FROM {_AGENTS} GROUP BY ALL
"""

REQUEST_VOLUME_ANOMALIES_SQL = f"""
WITH m AS ({DAILY_ASSISTANT_METRICS_SQL}),
w AS (SELECT day, version, requests,
             count(*) OVER prior AS cnt, avg(requests) OVER prior AS mp,
             stddev_samp(requests) OVER prior AS sp
      FROM m
      WINDOW prior AS (PARTITION BY version ORDER BY day
                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)),
z AS (SELECT day, version, requests,
             CASE WHEN cnt >= 7 THEN mp END AS mean_prev,
             CASE WHEN cnt >= 7 THEN sp END AS std_prev FROM w)
SELECT day, version, requests, mean_prev, std_prev,
       CASE WHEN std_prev <> 0 THEN (requests - mean_prev) / std_prev END AS zscore,
       coalesce(abs(CASE WHEN std_prev <> 0 THEN (requests - mean_prev) / std_prev END) > 3, false)
         AS anomaly
FROM z
"""

EXPERT_REVIEW_QUEUE_SQL = f"""
WITH a AS (SELECT trace_id, version, end_ts,
                  row_number() OVER (PARTITION BY trace_id ORDER BY start_ts, span_id) AS rn
           FROM {_AGENTS}),
c AS (SELECT trace_id, version FROM a
      WHERE rn = 1 AND end_ts IS NOT NULL
        AND trace_id NOT IN (SELECT trace_id FROM assessments WHERE source = 'HUMAN_EXPERT'))
SELECT version, CAST(rank AS INTEGER) AS rank, trace_id
FROM (SELECT version, trace_id,
             row_number() OVER (PARTITION BY version ORDER BY md5(trace_id), trace_id) AS rank
      FROM c)
WHERE rank <= 50
"""

MAJORITY_FEEDBACK_SQL = """
WITH t AS (SELECT DISTINCT trace_id FROM spans WHERE kind = 'AGENT'),
v AS (SELECT a.*, lower(trim(a.value)) AS val
      FROM assessments a JOIN t USING (trace_id) WHERE a.value IS NOT NULL),
l AS (SELECT trace_id, name, rater, val
      FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, rater
                                         ORDER BY ts DESC, assessment_id DESC) AS rn FROM v)
      WHERE rn = 1),
c AS (SELECT trace_id, name, val, count(*) AS n FROM l GROUP BY ALL),
s AS (SELECT trace_id, name, sum(n) AS votes, max(n) AS top FROM c GROUP BY ALL),
w AS (SELECT c.trace_id, c.name, count(*) AS k, min(c.val) AS val
      FROM c JOIN s ON c.trace_id = s.trace_id AND c.name = s.name AND c.n = s.top
      GROUP BY ALL)
SELECT s.trace_id, s.name, CAST(s.votes AS BIGINT) AS votes,
       CASE WHEN w.k = 1 THEN w.val END AS value, s.top / s.votes AS agree_share
FROM s JOIN w USING (trace_id, name)
"""

SPAN_DEPTHS_SQL = """
WITH RECURSIVE s AS (SELECT DISTINCT trace_id, span_id, parent_span_id FROM spans),
walk(trace_id, span_id, depth, root) AS (
  SELECT trace_id, span_id, 0, span_id FROM s WHERE parent_span_id IS NULL
  UNION ALL
  SELECT c.trace_id, c.span_id, w.depth + 1, w.root
  FROM s c JOIN walk w ON c.trace_id = w.trace_id AND c.parent_span_id = w.span_id)
SELECT s.trace_id, s.span_id, CAST(w.depth AS INTEGER) AS depth, w.root AS root_span_id
FROM s LEFT JOIN walk w ON s.trace_id = w.trace_id AND s.span_id = w.span_id
"""

JOINED_GUIDELINES_SQL = """
SELECT record_id,
       coalesce(array_to_string(list_filter(guidelines, lambda x: x IS NOT NULL),
                                chr(10) || chr(10)), '') AS joined
FROM eval_records
"""

REQUEST_BODIES_SQL = """
SELECT path, to_base64(content) AS b64,
       '{"dataframe_split":{"columns":[0],"data":[["' || to_base64(content) || '"]]}}'
         AS body_int_column,
       '{"dataframe_split":{"columns":["0"],"data":[["' || to_base64(content) || '"]]}}'
         AS body_str_column,
       '{"inputs":["' || to_base64(content) || '"]}' AS body_inputs,
       content AS decoded
FROM invoice_files
"""

NEAREST_VECTORS_SQL = """
WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e FROM embeddings
           WHERE embedding IS NOT NULL
             AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))),
n AS (SELECT len(e) AS n FROM v GROUP BY 1 ORDER BY count(*) DESC, n ASC LIMIT 1),
u AS (SELECT vec_id, e, sqrt(list_sum(list_transform(e, lambda x: x * x))) AS norm
      FROM v WHERE len(e) = (SELECT n FROM n)),
u2 AS (SELECT * FROM u WHERE norm > 0),
q AS (SELECT vec_id AS query_id, e AS qe, norm AS qn FROM u2 ORDER BY vec_id LIMIT 10),
p AS (SELECT query_id, vec_id, list_dot_product(e, qe) / (norm * qn) AS cosine
      FROM u2, q WHERE vec_id <> query_id)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, cosine
FROM (SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY cosine DESC, vec_id) AS rank
      FROM p)
WHERE rank <= 10
"""

REPEAT_CONTACTS_WITHIN_WEEK_SQL = """
WITH i AS (SELECT DISTINCT interaction_id, customer_id, lower(trim(issue_category)) AS category,
                  date_time
           FROM interactions
           WHERE customer_id IS NOT NULL AND date_time IS NOT NULL AND issue_category IS NOT NULL),
p AS (SELECT *, lag(interaction_id) OVER w AS previous_interaction_id,
             lag(date_time) OVER w AS prev_at
      FROM i WINDOW w AS (PARTITION BY customer_id, category ORDER BY date_time, interaction_id))
SELECT interaction_id, customer_id, category, previous_interaction_id,
       (epoch_us(date_time) - epoch_us(prev_at)) / 3600000000.0 AS gap_hours
FROM p
WHERE prev_at IS NOT NULL
  AND (epoch_us(date_time) - epoch_us(prev_at)) / 3600000000.0 <= 168
"""

CATALOG_GAPS_PER_REGION_SQL = """
SELECT region, count(*) AS subscribers,
       count(*) FILTER (WHERE s.plan_id IS NULL) AS missing_plan,
       count(*) FILTER (WHERE s.plan_id IS NOT NULL AND p.plan_id IS NULL) AS unknown_plan,
       count(*) FILTER (WHERE s.device_id IS NULL) AS missing_device,
       count(*) FILTER (WHERE s.device_id IS NOT NULL AND d.device_id IS NULL) AS unknown_device
FROM subscribers s
LEFT JOIN (SELECT DISTINCT plan_id FROM plans) p ON s.plan_id = p.plan_id
LEFT JOIN (SELECT DISTINCT device_id FROM devices) d ON s.device_id = d.device_id
GROUP BY region
"""
