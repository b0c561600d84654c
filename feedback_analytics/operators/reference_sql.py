"""Reference SQL (DuckDB dialect) stating what the unscored dashboard views return.

Each statement reads the raw `registrations` (and `fest_events`) tables as
views and spells the rules out in plain SQL, independently of the Spark
plans: the tests run both and compare. Sentiment views are checked against a
plain-Python statement of the scorer instead.
"""

from __future__ import annotations

_NULL_TOKENS = "'', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'NULL', 'null', 'None', '<NA>', '#N/A', '#NA'"


def _clean(col: str) -> str:
    return f"CASE WHEN {col} IN ({_NULL_TOKENS}) THEN NULL ELSE {col} END"


def _number(col: str) -> str:
    trimmed = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN {col} IS NULL OR {col} IN ({_NULL_TOKENS}) THEN NULL "
        f"WHEN regexp_full_match({trimmed}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN CAST({trimmed} AS DOUBLE) END"
    )


CURRENT_REGISTRATIONS_SQL = f"""
SELECT reg_id,
       {_clean('student_name')} AS student_name, {_clean('college')} AS college,
       {_clean('state')} AS state, {_clean('event_name')} AS event_name,
       {_clean('event_type')} AS event_type,
       {_number('amount_paid')} AS amount_paid,
       coalesce({_clean('feedback')}, '') AS feedback,
       {_number('rating')} AS rating, registered_at, received_at
FROM registrations
QUALIFY row_number() OVER (PARTITION BY reg_id ORDER BY received_at DESC) = 1
"""

SLICE = f"(SELECT * FROM ({CURRENT_REGISTRATIONS_SQL}) WHERE rating >= 1)"

EVENT_COUNTS_SQL = f"""
SELECT event_name, CAST(count(*) AS BIGINT) AS registrations,
       CAST(row_number() OVER (ORDER BY count(*) DESC, event_name) AS INTEGER) AS pos
FROM {SLICE} WHERE event_name IS NOT NULL GROUP BY event_name
"""

STATE_SUMMARY_SQL = f"""
SELECT state, CAST(count(student_name) AS BIGINT) AS participants,
       CAST(count(DISTINCT college) AS BIGINT) AS colleges,
       coalesce(sum(amount_paid), 0) AS revenue
FROM {SLICE} WHERE state IS NOT NULL GROUP BY state
"""

HEADLINE_KPIS_SQL = f"""
WITH s AS {SLICE},
ev AS (SELECT event_name, count(*) AS n FROM s WHERE event_name IS NOT NULL GROUP BY event_name)
SELECT CAST(count(*) AS BIGINT) AS registrations,
       CAST(count(DISTINCT college) AS BIGINT) AS colleges,
       CAST(count(DISTINCT state) AS BIGINT) AS states,
       avg(rating) AS avg_rating, coalesce(sum(amount_paid), 0) AS revenue,
       (SELECT event_name FROM ev ORDER BY n DESC, event_name LIMIT 1) AS top_event
FROM s
"""

ENGAGEMENT_FUNNEL_SQL = f"""
WITH s AS {SLICE}
SELECT 1 AS stage, 'Registered' AS label, CAST(count(*) AS BIGINT) AS responses FROM s
UNION ALL SELECT 2, 'Gave Meaningful Feedback', CAST(count(*) FILTER (WHERE length(feedback) > 10) AS BIGINT) FROM s
UNION ALL SELECT 3, 'Rated 5 Stars', CAST(count(*) FILTER (WHERE rating = 5) AS BIGINT) FROM s
"""

REVENUE_BY_EVENT_TYPE_SQL = f"""
WITH t AS (SELECT event_type, coalesce(sum(amount_paid), 0) AS revenue
           FROM {SLICE} WHERE event_type IS NOT NULL GROUP BY event_type)
SELECT event_type, revenue,
       CASE WHEN sum(revenue) OVER () > 0
            THEN round_even(revenue / sum(revenue) OVER () * 100 * 100, 0) / 100 ELSE 0 END AS share_pct
FROM t
"""

TOP_COLLEGES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, college) AS INTEGER) AS rank, college,
       CAST(count(*) AS BIGINT) AS registrations
FROM {SLICE} WHERE college IS NOT NULL GROUP BY college
ORDER BY registrations DESC, college LIMIT 10
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT event_name, rating, CAST(count(*) AS BIGINT) AS responses,
       count(*) / sum(count(*)) OVER (PARTITION BY event_name) * 100 AS share_pct
FROM {SLICE} WHERE event_name IS NOT NULL GROUP BY event_name, rating
"""

RATING_BOX_STATS_SQL = f"""
WITH q AS (
  SELECT event_name, CAST(count(*) AS BIGINT) AS responses,
         quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM {SLICE} WHERE event_name IS NOT NULL GROUP BY event_name)
SELECT q.event_name, responses, q1, median, q3,
       min(rating) FILTER (WHERE rating >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(rating) FILTER (WHERE rating <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE rating < q1 - 1.5 * (q3 - q1) OR rating > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers
FROM q JOIN {SLICE} s ON s.event_name = q.event_name
GROUP BY q.event_name, responses, q1, median, q3
"""

STATE_EVENT_MATRIX_SQL = f"""
SELECT state, event_name, CAST(count(*) AS BIGINT) AS registrations, coalesce(sum(amount_paid), 0) AS revenue
FROM {SLICE} WHERE state IS NOT NULL AND event_name IS NOT NULL GROUP BY state, event_name
"""

FILTER_OPTIONS_SQL = f"""
WITH c AS ({CURRENT_REGISTRATIONS_SQL}),
v AS (SELECT DISTINCT 'state' AS option, state AS value FROM c WHERE state IS NOT NULL
      UNION SELECT DISTINCT 'event', event_name FROM c WHERE event_name IS NOT NULL)
SELECT option, value, row_number() OVER (PARTITION BY option ORDER BY value) AS pos FROM v
"""

CATALOGUE_MISMATCHES_SQL = f"""
WITH c AS ({CURRENT_REGISTRATIONS_SQL}),
r AS (SELECT c.event_name, c.event_type,
             CASE WHEN c.event_name IS NULL THEN 'missing_event'
                  WHEN f.event_name IS NULL THEN 'unknown_event'
                  WHEN c.event_type IS DISTINCT FROM f.event_type THEN 'type_mismatch' END AS reason
      FROM c LEFT JOIN fest_events f ON c.event_name = f.event_name)
SELECT event_name, event_type, reason, CAST(count(*) AS BIGINT) AS registrations
FROM r WHERE reason IS NOT NULL GROUP BY ALL
"""

REGISTRATION_VERSIONS_SQL = """
SELECT reg_id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT received_at) AS BIGINT) AS versions,
       min(received_at) AS first_received, max(received_at) AS last_received,
       arg_min_null(rating, received_at) IS DISTINCT FROM arg_max_null(rating, received_at) AS rating_changed,
       arg_min_null(feedback, received_at) IS DISTINCT FROM arg_max_null(feedback, received_at) AS feedback_changed
FROM registrations GROUP BY reg_id HAVING count(*) > 1
"""

QUARANTINE_SQL = f"""
SELECT DISTINCT reg_id, received_at, rating AS rating_raw, amount_paid AS amount_raw,
       rating IS NOT NULL AND rating NOT IN ({_NULL_TOKENS}) AND ({_number('rating')}) IS NULL AS bad_rating,
       amount_paid IS NOT NULL AND amount_paid NOT IN ({_NULL_TOKENS}) AND ({_number('amount_paid')}) IS NULL AS bad_amount
FROM registrations
WHERE (rating IS NOT NULL AND rating NOT IN ({_NULL_TOKENS}) AND ({_number('rating')}) IS NULL)
   OR (amount_paid IS NOT NULL AND amount_paid NOT IN ({_NULL_TOKENS}) AND ({_number('amount_paid')}) IS NULL)
"""

REFERENCE_SQL = {
    "event_counts": EVENT_COUNTS_SQL,
    "state_summary": STATE_SUMMARY_SQL,
    "headline_kpis": HEADLINE_KPIS_SQL,
    "engagement_funnel": ENGAGEMENT_FUNNEL_SQL,
    "revenue_by_event_type": REVENUE_BY_EVENT_TYPE_SQL,
    "top_colleges": TOP_COLLEGES_SQL,
    "rating_distribution": RATING_DISTRIBUTION_SQL,
    "rating_box_stats": RATING_BOX_STATS_SQL,
    "state_event_matrix": STATE_EVENT_MATRIX_SQL,
    "filter_options": FILTER_OPTIONS_SQL,
    "catalogue_mismatches": CATALOGUE_MISMATCHES_SQL,
    "registration_versions": REGISTRATION_VERSIONS_SQL,
    "quarantine_bad_registrations": QUARANTINE_SQL,
}
