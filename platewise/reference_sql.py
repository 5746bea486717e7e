"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each constant is a standalone query over the landed tables registered as
views under their table names.  The statements are written independently of
the Spark code (RE2 regular expressions, ``\\p{Zs}`` trimming, window
rankings) and serve as an oracle in the test suite.  Timestamps are returned
as UTC wall-clock values.
"""

from __future__ import annotations

_WELL_QUOTED = r'(?:"(?:[^"]|"")*"|[^,"]*)(?:,(?:"(?:[^"]|"")*"|[^,"]*))*'
_NEXT_FIELD = r',("(?:[^"]|"")*"|[^,"]*)'
_COST = r"-?[0-9]+(\.[0-9]+)?"
_TRIM = r"'^\p{Zs}+|\p{Zs}+$', '', 'g'"
_BOM = "﻿"

# Candidate files through staged sales, shared by most statements.
STAGING_CTES = f"""
WITH cand AS (
    SELECT file_id, any_value(path) AS path, any_value(header) AS header,
           any_value(arrived_at AT TIME ZONE 'UTC') AS arrived_at
    FROM landing_files
    WHERE regexp_full_match(path, 'raw/[^/]*\\.csv')
    GROUP BY file_id
),
files AS (
    SELECT *, date_trunc('hour', arrived_at) + INTERVAL 1 HOUR AS loaded_at,
           string_split(regexp_replace(header, '^{_BOM}', ''), ',') AS names
    FROM cand
),
rec AS (
    SELECT file_id, line_no, any_value(line) AS line
    FROM landing_rows WHERE line <> '' GROUP BY file_id, line_no
),
tok AS (
    SELECT r.file_id, r.line_no, f.path, f.loaded_at, f.names,
           CASE WHEN regexp_full_match(r.line, '{_WELL_QUOTED}') THEN
               list_transform(regexp_extract_all(',' || r.line, '{_NEXT_FIELD}', 1),
                   lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"')
                                  WHEN x = '' THEN NULL ELSE x END)
           END AS vals
    FROM rec r JOIN files f USING (file_id)
),
shaped AS (
    SELECT *, coalesce(len(vals) = len(names), false) AS shape_ok FROM tok
),
fields AS (
    SELECT file_id, line_no, path, loaded_at, names, vals, shape_ok,
           CASE WHEN shape_ok THEN vals[list_position(names, 'restaurant_names')] END AS restaurant_names,
           CASE WHEN shape_ok THEN vals[list_position(names, 'food_names')] END AS food_names,
           CASE WHEN shape_ok THEN vals[list_position(names, 'first_name')] END AS first_name,
           CASE WHEN shape_ok THEN vals[list_position(names, 'food_cost')] END AS food_cost,
           CASE WHEN shape_ok THEN vals[list_position(names, 'note')] END AS note
    FROM shaped
),
parsed AS (
    SELECT *, (NOT shape_ok) OR coalesce(food_cost <> '' AND NOT regexp_full_match(food_cost, '{_COST}'), false)
              AS malformed
    FROM fields
),
validated AS (
    SELECT f.file_id, f.path, f.loaded_at, f.header, f.names,
           coalesce(p.n, 0)::BIGINT AS data_lines, coalesce(p.bad, 0)::BIGINT AS malformed_lines
    FROM files f LEFT JOIN (
        SELECT file_id, count(*) AS n, sum(malformed::INT) AS bad FROM parsed GROUP BY file_id
    ) p USING (file_id)
),
batches AS (
    SELECT loaded_at, row_number() OVER (ORDER BY loaded_at) AS batch_id,
           sum(malformed_lines) > 0
           OR NOT (bool_or(list_contains(names, 'restaurant_names')) AND bool_or(list_contains(names, 'food_names'))
                   AND bool_or(list_contains(names, 'first_name')) AND bool_or(list_contains(names, 'food_cost')))
           AS rejected
    FROM validated GROUP BY loaded_at
),
manifest AS (
    SELECT v.file_id, v.path AS filename, b.batch_id::BIGINT AS batch_id, v.loaded_at,
           v.data_lines AS row_count, v.malformed_lines AS bad_rows,
           CASE WHEN b.rejected THEN 'error' ELSE 'archived' END AS status
    FROM validated v JOIN batches b USING (loaded_at)
),
raw AS (
    SELECT p.restaurant_names, p.food_names, p.first_name,
           TRY_CAST(p.food_cost AS DECIMAL(30,15)) AS food_cost, p.note,
           p.path AS filename, p.loaded_at
    FROM parsed p JOIN manifest m USING (file_id) WHERE m.status = 'archived'
),
trimmed AS (
    SELECT regexp_replace(restaurant_names, {_TRIM}) AS restaurant_name,
           regexp_replace(food_names, {_TRIM}) AS food_name,
           regexp_replace(first_name, {_TRIM}) AS first_name,
           CAST(round(food_cost, 2) AS DECIMAL(18,2)) AS food_cost,
           filename, loaded_at
    FROM raw
),
staged AS (
    SELECT * FROM trimmed
    WHERE restaurant_name IS NOT NULL AND food_name IS NOT NULL AND first_name IS NOT NULL
      AND food_cost IS NOT NULL AND filename IS NOT NULL
),
food_sales AS (
    SELECT restaurant_name, food_name, count(*)::BIGINT AS total_orders,
           CAST(sum(food_cost) AS DECIMAL(28,2)) AS total_revenue
    FROM staged GROUP BY ALL
),
customer_visits AS (
    SELECT restaurant_name, first_name, count(*)::BIGINT AS visit_count,
           CAST(sum(food_cost) AS DECIMAL(28,2)) AS total_spent
    FROM staged GROUP BY ALL
),
restaurant_visits AS (
    SELECT restaurant_name, count(DISTINCT first_name)::BIGINT AS unique_visitors_count,
           count(*)::BIGINT AS visitors_count
    FROM staged GROUP BY ALL
),
restaurant_earnings AS (
    SELECT restaurant_name, CAST(sum(food_cost) AS DECIMAL(28,2)) AS earnings FROM staged GROUP BY ALL
),
food_totals AS (
    SELECT food_name, sum(total_orders)::BIGINT AS total_orders,
           CAST(sum(total_revenue) AS DECIMAL(28,2)) AS total_revenue
    FROM food_sales WHERE food_name IS NOT NULL GROUP BY ALL
),
customer_totals AS (
    SELECT first_name, sum(visit_count)::BIGINT AS visit_count,
           CAST(sum(total_spent) AS DECIMAL(28,2)) AS total_spent
    FROM customer_visits WHERE first_name IS NOT NULL GROUP BY ALL
),
dim_restaurant AS (
    SELECT md5(restaurant_name) AS id, restaurant_name, max(loaded_at) AS loaded_at FROM staged GROUP BY restaurant_name
),
dim_customer AS (
    SELECT md5(first_name) AS id, first_name, max(loaded_at) AS loaded_at FROM staged GROUP BY first_name
),
dim_food AS (
    SELECT md5(food_name) AS id, food_name, max(loaded_at) AS loaded_at FROM staged GROUP BY food_name
)
"""

LANDING_FILE_LISTING = STAGING_CTES + "SELECT file_id, path, arrived_at, loaded_at FROM files"

CSV_HEADER_COLUMNS = f"""
WITH f AS (
    SELECT file_id, string_split(regexp_replace(any_value(header), '^{_BOM}', ''), ',') AS names
    FROM landing_files GROUP BY file_id HAVING any_value(header) <> ''
)
SELECT file_id, CAST(generate_subscripts(names, 1) AS INTEGER) AS position, unnest(names) AS column_name FROM f
"""

PARSE_LANDING_LINES = STAGING_CTES + """
SELECT file_id, line_no, restaurant_names, food_names, first_name, food_cost, note, malformed FROM parsed
"""

VALIDATE_LANDING_FILES = STAGING_CTES + """
SELECT file_id, path, loaded_at, data_lines, malformed_lines,
       list_sort(list_filter(['restaurant_names', 'food_names', 'first_name', 'food_cost'],
                             lambda c: NOT list_contains(names, c))) AS missing_columns,
       malformed_lines = 0 AS valid
FROM validated
"""

LOAD_MANIFEST = STAGING_CTES + "SELECT * FROM manifest"

HEADER_VARIANTS = STAGING_CTES + f"""
SELECT regexp_replace(f.header, '^{_BOM}', '') AS header, count(*)::BIGINT AS files,
       sum(starts_with(f.header, '{_BOM}')::INT)::BIGINT AS bom_files,
       coalesce(sum(r.n), 0)::BIGINT AS data_lines
FROM files f LEFT JOIN (SELECT file_id, count(*) AS n FROM rec GROUP BY file_id) r USING (file_id)
GROUP BY 1
"""

INFER_COLUMN_TYPES = STAGING_CTES + f"""
, pairs AS (
    SELECT unnest(names) AS column_name, unnest(vals) AS v FROM parsed WHERE NOT malformed
),
stats AS (
    SELECT column_name, count(v)::BIGINT AS n,
           coalesce(bool_and(regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS BIGINT) IS NOT NULL)
                    FILTER (WHERE v IS NOT NULL), true) AS all_int,
           coalesce(bool_and(regexp_full_match(v, '{_COST}')) FILTER (WHERE v IS NOT NULL), true) AS all_dec
    FROM pairs GROUP BY column_name
),
names AS (SELECT DISTINCT unnest(names) AS column_name FROM files)
SELECT column_name,
       CASE WHEN coalesce(n, 0) = 0 THEN 'string' WHEN all_int THEN 'bigint' WHEN all_dec THEN 'decimal'
            ELSE 'string' END AS inferred_type,
       coalesce(n, 0)::BIGINT AS non_null_values
FROM names LEFT JOIN stats USING (column_name)
"""

TRANSACTION_ID_CHECK = STAGING_CTES + """
, ids AS (SELECT uuid()::VARCHAR AS transaction_id FROM raw)
SELECT count(*)::BIGINT AS raw_rows, count(DISTINCT transaction_id)::BIGINT AS distinct_ids,
       count(*) FILTER (WHERE regexp_full_match(transaction_id,
           '[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}'))::BIGINT AS well_formed_ids
FROM ids
"""

DUPLICATE_DELIVERIES = STAGING_CTES + """
, lines AS (
    SELECT file_id, line_no, any_value(line) AS line FROM landing_rows GROUP BY file_id, line_no
),
content AS (
    SELECT f.file_id, f.path, f.arrived_at, f.header,
           count(l.line_no)::BIGINT AS lines,
           coalesce(string_agg(l.line, chr(10) ORDER BY l.line_no), '') AS body
    FROM files f LEFT JOIN lines l USING (file_id)
    GROUP BY f.file_id, f.path, f.arrived_at, f.header
),
ranked AS (
    SELECT *, first_value(file_id) OVER (PARTITION BY header, lines, body ORDER BY arrived_at, file_id)
              AS first_file_id
    FROM content
)
SELECT file_id, path, first_file_id, lines FROM ranked WHERE file_id <> first_file_id
"""

TRIM_NAMES = STAGING_CTES + f"""
, vals AS (
    SELECT 'restaurant_names' AS column_name, restaurant_names AS raw_value FROM raw
    UNION SELECT 'food_names', food_names FROM raw
    UNION SELECT 'first_name', first_name FROM raw
)
SELECT column_name, raw_value, regexp_replace(raw_value, {_TRIM}) AS trimmed
FROM vals WHERE raw_value IS NOT NULL
"""

ROUND_COST = STAGING_CTES + """
SELECT DISTINCT food_cost AS raw_cost, CAST(round(food_cost, 2) AS DECIMAL(18,2)) AS food_cost
FROM raw WHERE food_cost IS NOT NULL
"""

INCOMPLETE_ROWS_REPORT = STAGING_CTES + """
SELECT filename, loaded_at, count(*)::BIGINT AS raw_rows,
       count(*) FILTER (WHERE restaurant_name IS NOT NULL AND food_name IS NOT NULL AND first_name IS NOT NULL
                        AND food_cost IS NOT NULL AND filename IS NOT NULL)::BIGINT AS staged_rows,
       count(*) FILTER (WHERE restaurant_name IS NULL)::BIGINT AS null_restaurant,
       count(*) FILTER (WHERE food_name IS NULL)::BIGINT AS null_food,
       count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS null_customer,
       count(*) FILTER (WHERE food_cost IS NULL)::BIGINT AS null_cost
FROM trimmed GROUP BY filename, loaded_at
"""

SURROGATE_KEYS = STAGING_CTES + """
SELECT kind, name, md5(name) AS id FROM (
    SELECT 'restaurant' AS kind, restaurant_name AS name FROM staged
    UNION SELECT 'customer', first_name FROM staged
    UNION SELECT 'food', food_name FROM staged
)
"""

INCREMENTAL_NEW_ROWS_ALL = STAGING_CTES + """
SELECT loaded_at, count(*)::BIGINT AS rows, CAST(sum(food_cost) AS DECIMAL(28,2)) AS cost_total
FROM staged GROUP BY loaded_at
"""

DIM_RESTAURANT = STAGING_CTES + "SELECT * FROM dim_restaurant"
DIM_CUSTOMER = STAGING_CTES + "SELECT * FROM dim_customer"
DIM_FOOD = STAGING_CTES + "SELECT * FROM dim_food"

DIM_SOURCE = STAGING_CTES + """
SELECT DISTINCT md5(filename || '-' || strftime(loaded_at, '%Y-%m-%d %H:%M:%S.%f')) AS id, filename, loaded_at
FROM staged
"""

RESTAURANT_VISITS = STAGING_CTES + "SELECT * FROM restaurant_visits"
RESTAURANT_EARNINGS = STAGING_CTES + "SELECT * FROM restaurant_earnings"
FOOD_SALES = STAGING_CTES + "SELECT * FROM food_sales"
CUSTOMER_VISITS = STAGING_CTES + "SELECT * FROM customer_visits"
FOOD_TOTALS = STAGING_CTES + "SELECT * FROM food_totals"
CUSTOMER_TOTALS = STAGING_CTES + "SELECT * FROM customer_totals"
RESTAURANT_LIST = STAGING_CTES + "SELECT restaurant_name FROM dim_restaurant"
CUSTOMER_VISITS_ALL_SELECTED = CUSTOMER_VISITS

TOP_FOOD_PER_RESTAURANT = STAGING_CTES + """
SELECT * FROM food_sales QUALIFY row_number() OVER (
    PARTITION BY restaurant_name ORDER BY total_orders DESC, total_revenue DESC, food_name ASC NULLS LAST) = 1
"""
MOST_POPULAR_DISH = TOP_FOOD_PER_RESTAURANT

TOP_REVENUE_FOOD_PER_RESTAURANT = STAGING_CTES + """
SELECT * FROM food_sales QUALIFY row_number() OVER (
    PARTITION BY restaurant_name ORDER BY total_revenue DESC, total_orders DESC, food_name ASC NULLS LAST) = 1
"""

TOP_CUSTOMER_PER_RESTAURANT = STAGING_CTES + """
SELECT * FROM customer_visits QUALIFY row_number() OVER (
    PARTITION BY restaurant_name ORDER BY visit_count DESC, total_spent DESC, first_name ASC NULLS LAST) = 1
"""

FAVORITE_RESTAURANT_PER_CUSTOMER = STAGING_CTES + """
SELECT first_name, restaurant_name, visit_count FROM customer_visits QUALIFY row_number() OVER (
    PARTITION BY first_name ORDER BY visit_count DESC, total_spent DESC, restaurant_name ASC NULLS LAST) = 1
"""

MOST_VISITED_RESTAURANT = STAGING_CTES + """
SELECT restaurant_name, visitors_count FROM restaurant_visits
ORDER BY visitors_count DESC, restaurant_name ASC NULLS LAST LIMIT 1
"""

MOST_UNIQUE_VISITORS = STAGING_CTES + """
SELECT restaurant_name, unique_visitors_count FROM restaurant_visits
ORDER BY unique_visitors_count DESC, restaurant_name ASC NULLS LAST LIMIT 1
"""

TOP_EARNING_RESTAURANT = STAGING_CTES + """
SELECT restaurant_name, earnings FROM restaurant_earnings ORDER BY earnings DESC, restaurant_name ASC NULLS LAST LIMIT 1
"""

TOP_SELLING_FOOD = STAGING_CTES + """
SELECT food_name, total_orders FROM food_totals
ORDER BY total_orders DESC, total_revenue DESC, food_name ASC NULLS LAST LIMIT 1
"""

TOP_REVENUE_FOOD = STAGING_CTES + """
SELECT food_name, total_revenue FROM food_totals
ORDER BY total_revenue DESC, total_orders DESC, food_name ASC NULLS LAST LIMIT 1
"""

MOST_FREQUENT_CUSTOMER = STAGING_CTES + """
SELECT first_name, visit_count FROM customer_totals
ORDER BY visit_count DESC, total_spent DESC, first_name ASC NULLS LAST LIMIT 1
"""

CUSTOMER_WITH_MOST_RESTAURANTS = STAGING_CTES + """
SELECT first_name, count(DISTINCT restaurant_name)::BIGINT AS restaurants, sum(visit_count)::BIGINT AS visit_count
FROM customer_visits WHERE first_name IS NOT NULL GROUP BY first_name
ORDER BY restaurants DESC, visit_count DESC, first_name ASC NULLS LAST LIMIT 1
"""

RANKED_FOOD_SALES = STAGING_CTES + """
SELECT row_number() OVER (ORDER BY total_revenue DESC, total_orders DESC, restaurant_name ASC NULLS LAST,
                                   food_name ASC NULLS LAST)::BIGINT AS position,
       restaurant_name, food_name, total_orders, total_revenue
FROM food_sales
"""

RANKED_CUSTOMER_VISITS = STAGING_CTES + """
SELECT row_number() OVER (ORDER BY visit_count DESC, total_spent DESC, restaurant_name ASC NULLS LAST,
                                   first_name ASC NULLS LAST)::BIGINT AS position,
       restaurant_name, first_name, visit_count, total_spent
FROM customer_visits
"""

SORTED_DIMENSIONS = STAGING_CTES + """
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY name)::BIGINT AS position, name, id FROM (
    SELECT 'restaurant' AS dimension, restaurant_name AS name, id FROM dim_restaurant
    UNION ALL SELECT 'customer', first_name, id FROM dim_customer
    UNION ALL SELECT 'food', food_name, id FROM dim_food
)
"""

_KPI_ALL = """
SELECT 'Most Visited' AS label, restaurant_name AS winner, CAST(visitors_count AS DECIMAL(28,2)) AS measure,
       CAST(visitors_count AS VARCHAR) AS display
FROM (SELECT * FROM restaurant_visits ORDER BY visitors_count DESC, restaurant_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Most Unique Visitors', restaurant_name, CAST(unique_visitors_count AS DECIMAL(28,2)),
       CAST(unique_visitors_count AS VARCHAR)
FROM (SELECT * FROM restaurant_visits ORDER BY unique_visitors_count DESC, restaurant_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Top Earnings', restaurant_name, earnings, '$' || CAST(earnings AS VARCHAR)
FROM (SELECT * FROM restaurant_earnings ORDER BY earnings DESC, restaurant_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Top Selling Food', food_name, CAST(total_orders AS DECIMAL(28,2)), CAST(total_orders AS VARCHAR)
FROM (SELECT * FROM food_totals ORDER BY total_orders DESC, total_revenue DESC, food_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Most Profitable Food', food_name, total_revenue, '$' || CAST(total_revenue AS VARCHAR)
FROM (SELECT * FROM food_totals ORDER BY total_revenue DESC, total_orders DESC, food_name ASC NULLS LAST LIMIT 1)
UNION ALL
SELECT 'Most Frequent Customer', first_name, CAST(visit_count AS DECIMAL(28,2)), CAST(visit_count AS VARCHAR)
FROM (SELECT * FROM customer_totals ORDER BY visit_count DESC, total_spent DESC, first_name ASC NULLS LAST LIMIT 1)
"""

KPI_PANEL_ALL_RESTAURANTS = STAGING_CTES + _KPI_ALL

KPI_PANEL_ALL_SELECTIONS = STAGING_CTES + f"""
, overall AS ({_KPI_ALL})
SELECT CAST(NULL AS VARCHAR) AS selection, * FROM overall
UNION ALL
SELECT restaurant_name, 'Most Visited', restaurant_name, CAST(visitors_count AS DECIMAL(28,2)),
       CAST(visitors_count AS VARCHAR) FROM restaurant_visits
UNION ALL
SELECT restaurant_name, 'Most Unique Visitors', restaurant_name, CAST(unique_visitors_count AS DECIMAL(28,2)),
       CAST(unique_visitors_count AS VARCHAR) FROM restaurant_visits
UNION ALL
SELECT restaurant_name, 'Top Earnings', restaurant_name, earnings, '$' || CAST(earnings AS VARCHAR)
FROM restaurant_earnings
UNION ALL
SELECT restaurant_name, 'Top Selling Food', food_name, CAST(total_orders AS DECIMAL(28,2)),
       CAST(total_orders AS VARCHAR)
FROM (SELECT * FROM food_sales WHERE food_name IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY restaurant_name ORDER BY total_orders DESC, total_revenue DESC, food_name) = 1)
UNION ALL
SELECT restaurant_name, 'Most Profitable Food', food_name, total_revenue, '$' || CAST(total_revenue AS VARCHAR)
FROM (SELECT * FROM food_sales WHERE food_name IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY restaurant_name ORDER BY total_revenue DESC, total_orders DESC, food_name) = 1)
UNION ALL
SELECT restaurant_name, 'Most Frequent Customer', first_name, CAST(visit_count AS DECIMAL(28,2)),
       CAST(visit_count AS VARCHAR)
FROM (SELECT * FROM customer_visits WHERE first_name IS NOT NULL QUALIFY row_number() OVER (
      PARTITION BY restaurant_name ORDER BY visit_count DESC, total_spent DESC, first_name) = 1)
"""

RESTAURANT_SERIES_ALL = STAGING_CTES + """
SELECT restaurant_name, 'visitors_count' AS metric, CAST(visitors_count AS DECIMAL(28,2)) AS value
FROM restaurant_visits
UNION ALL SELECT restaurant_name, 'unique_visitors_count', CAST(unique_visitors_count AS DECIMAL(28,2))
FROM restaurant_visits
UNION ALL SELECT restaurant_name, 'earnings', earnings FROM restaurant_earnings
"""

RESTAURANT_SCORECARD = STAGING_CTES + """
, tf AS (SELECT * FROM food_sales QUALIFY row_number() OVER (PARTITION BY restaurant_name
         ORDER BY total_orders DESC, total_revenue DESC, food_name ASC NULLS LAST) = 1),
tr AS (SELECT * FROM food_sales QUALIFY row_number() OVER (PARTITION BY restaurant_name
         ORDER BY total_revenue DESC, total_orders DESC, food_name ASC NULLS LAST) = 1),
tc AS (SELECT * FROM customer_visits QUALIFY row_number() OVER (PARTITION BY restaurant_name
         ORDER BY visit_count DESC, total_spent DESC, first_name ASC NULLS LAST) = 1)
SELECT v.restaurant_name, v.visitors_count, v.unique_visitors_count, e.earnings,
       tf.food_name AS top_food, tf.total_orders AS top_food_orders,
       tr.food_name AS top_revenue_food, tr.total_revenue AS top_food_revenue,
       tc.first_name AS top_customer, tc.visit_count AS top_customer_visits
FROM restaurant_visits v
LEFT JOIN restaurant_earnings e USING (restaurant_name)
LEFT JOIN tf USING (restaurant_name)
LEFT JOIN tr USING (restaurant_name)
LEFT JOIN tc USING (restaurant_name)
"""

BATCH_LOAD_REPORT = STAGING_CTES + """
SELECT m.batch_id, m.loaded_at, any_value(m.status) AS status, count(*)::BIGINT AS files,
       sum(m.row_count)::BIGINT AS records, sum(m.bad_rows)::BIGINT AS bad_rows,
       coalesce(any_value(s.n), 0)::BIGINT AS staged_rows,
       CAST(coalesce(any_value(s.c), 0) AS DECIMAL(28,2)) AS staged_cost
FROM manifest m LEFT JOIN (
    SELECT loaded_at, count(*) AS n, sum(food_cost) AS c FROM staged GROUP BY loaded_at
) s USING (loaded_at)
GROUP BY m.batch_id, m.loaded_at
"""

DATA_QUALITY_REPORT = STAGING_CTES + """
SELECT * FROM (VALUES ('orphan_restaurant', 0::BIGINT), ('orphan_customer', 0::BIGINT), ('orphan_food', 0::BIGINT),
                      ('duplicate_transaction_id', 0::BIGINT), ('visits_mismatch', 0::BIGINT),
                      ('earnings_mismatch', 0::BIGINT)) t(check_name, failing)
UNION ALL
SELECT 'empty_name', count(*) FILTER (WHERE restaurant_name = '' OR food_name = '' OR first_name = '')::BIGINT
FROM staged
UNION ALL
SELECT 'negative_cost', count(*) FILTER (WHERE food_cost < 0)::BIGINT FROM staged
"""

# Message log ------------------------------------------------------------------

MESSAGE_CTES = r"""
WITH rec AS (
    SELECT partition_id, msg_offset, any_value(produced_at AT TIME ZONE 'UTC') AS produced_at,
           any_value(msg_value) AS msg_value
    FROM sale_messages WHERE msg_value IS NOT NULL GROUP BY partition_id, msg_offset
),
typed AS (
    SELECT *, CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' ELSE false END AS is_object
    FROM rec
),
checked AS (
    SELECT *,
        CASE WHEN is_object THEN json_type(msg_value, '$.event_id') END AS t_event,
        CASE WHEN is_object THEN json_extract_string(msg_value, '$.event_id') END AS v_event,
        CASE WHEN is_object THEN json_type(msg_value, '$.ordered_at') END AS t_time,
        CASE WHEN is_object THEN json_extract_string(msg_value, '$.ordered_at') END AS v_time,
        CASE WHEN is_object THEN json_type(msg_value, '$.restaurant_name') END AS t_r,
        CASE WHEN is_object THEN json_type(msg_value, '$.food_name') END AS t_f,
        CASE WHEN is_object THEN json_type(msg_value, '$.first_name') END AS t_c,
        CASE WHEN is_object THEN json_type(msg_value, '$.food_cost') END AS t_cost,
        CASE WHEN is_object THEN json_extract_string(msg_value, '$.food_cost') END AS v_cost
    FROM typed
),
judged AS (
    SELECT *,
        is_object
        AND coalesce(t_event = 'VARCHAR' AND length(v_event) > 0, false)
        AND coalesce(t_time = 'VARCHAR'
                     AND regexp_full_match(v_time, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z')
                     AND TRY_CAST(v_time AS TIMESTAMPTZ) IS NOT NULL, false)
        AND coalesce(t_r, 'NULL') IN ('VARCHAR', 'NULL') AND coalesce(t_f, 'NULL') IN ('VARCHAR', 'NULL')
        AND coalesce(t_c, 'NULL') IN ('VARCHAR', 'NULL')
        AND (coalesce(t_cost, 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
             OR (t_cost = 'VARCHAR' AND regexp_full_match(v_cost, '-?[0-9]+(\.[0-9]+)?')))
        AS valid
    FROM checked
),
parsed AS (
    SELECT partition_id, msg_offset, produced_at, msg_value, valid,
           CASE WHEN NOT is_object THEN 'not_json' WHEN NOT valid THEN 'bad_field' END AS reason,
           CASE WHEN valid THEN v_event END AS event_id,
           CASE WHEN valid THEN json_extract_string(msg_value, '$.restaurant_name') END AS restaurant_name,
           CASE WHEN valid THEN json_extract_string(msg_value, '$.food_name') END AS food_name,
           CASE WHEN valid THEN json_extract_string(msg_value, '$.first_name') END AS first_name,
           CASE WHEN valid THEN TRY_CAST(v_cost AS DECIMAL(30,15)) END AS food_cost,
           CASE WHEN valid THEN TRY_CAST(v_time AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS ordered_at
    FROM judged
),
events AS (
    SELECT event_id, partition_id, msg_offset, produced_at, restaurant_name, food_name, first_name, food_cost,
           ordered_at, count(*) OVER (PARTITION BY event_id)::BIGINT AS copies
    FROM parsed WHERE valid
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY produced_at, partition_id, msg_offset) = 1
),
sales AS (
    SELECT event_id,
           regexp_replace(restaurant_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS restaurant_name,
           regexp_replace(food_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS food_name,
           regexp_replace(first_name, '^\p{Zs}+|\p{Zs}+$', '', 'g') AS first_name,
           CAST(round(food_cost, 2) AS DECIMAL(18,2)) AS food_cost, ordered_at
    FROM events
    WHERE restaurant_name IS NOT NULL AND food_name IS NOT NULL AND first_name IS NOT NULL AND food_cost IS NOT NULL
)
"""

PARSE_SALE_MESSAGES = MESSAGE_CTES + """
SELECT partition_id, msg_offset, produced_at, valid, event_id, restaurant_name, food_name, first_name, food_cost,
       ordered_at
FROM parsed
"""

QUARANTINE_BAD_MESSAGES = MESSAGE_CTES + """
SELECT partition_id, msg_offset, produced_at, msg_value, reason FROM parsed WHERE NOT valid
"""

DEDUPE_SALE_MESSAGES = MESSAGE_CTES + "SELECT * FROM events"

MESSAGE_SALES = MESSAGE_CTES + "SELECT * FROM sales"

LATE_MESSAGES = MESSAGE_CTES + """
, scanned AS (
    SELECT *, max(ordered_at) OVER (ORDER BY produced_at, partition_id, msg_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM events
)
SELECT event_id, restaurant_name, ordered_at, produced_at,
       floor((epoch_us(seen) - epoch_us(ordered_at)) / 1000000)::BIGINT AS lateness_seconds
FROM scanned WHERE epoch_us(seen) - epoch_us(ordered_at) > 3600000000
"""

WINDOWED_RESTAURANT_SALES = MESSAGE_CTES + """
SELECT restaurant_name, date_trunc('hour', ordered_at) AS window_start,
       date_trunc('hour', ordered_at) + INTERVAL 1 HOUR AS window_end,
       count(*)::BIGINT AS orders, CAST(sum(food_cost) AS DECIMAL(28,2)) AS revenue
FROM sales GROUP BY ALL
"""

MESSAGE_RESTAURANT_SUMMARY = MESSAGE_CTES + """
SELECT restaurant_name, count(DISTINCT first_name)::BIGINT AS unique_visitors_count,
       count(*)::BIGINT AS visitors_count, CAST(sum(food_cost) AS DECIMAL(28,2)) AS earnings
FROM sales GROUP BY ALL
"""

# Warehouse job ------------------------------------------------------------------

REFRESH_WAREHOUSE = STAGING_CTES + """
SELECT v.restaurant_name, v.unique_visitors_count, v.visitors_count, e.earnings
FROM restaurant_visits v LEFT JOIN restaurant_earnings e USING (restaurant_name)
"""

FACT_ROWS_PER_BATCH = STAGING_CTES + """
SELECT loaded_at, count(*)::BIGINT AS fact_rows, CAST(sum(food_cost) AS DECIMAL(28,2)) AS cost_total
FROM staged GROUP BY loaded_at
"""

# Added reports ----------------------------------------------------------------

NAME_VARIANTS = STAGING_CTES + """
, spellings AS (
    SELECT kind, name, count(*) AS sales FROM (
        SELECT 'restaurant' AS kind, restaurant_name AS name FROM staged
        UNION ALL SELECT 'customer', first_name FROM staged
        UNION ALL SELECT 'food', food_name FROM staged
    ) GROUP BY kind, name
),
folded AS (SELECT *, lower(name) AS folded FROM spellings),
groups AS (SELECT kind, folded, count(*) AS spellings FROM folded GROUP BY kind, folded HAVING count(*) > 1)
SELECT f.kind, f.folded, f.name, f.sales::BIGINT AS sales, g.spellings::BIGINT AS spellings
FROM folded f JOIN groups g USING (kind, folded)
"""

SALES_BY_CHANNEL = STAGING_CTES + """
, msg AS (""" + MESSAGE_CTES + """
    SELECT * FROM sales
),
both_channels AS (
    SELECT restaurant_name, first_name, food_cost, 'file' AS channel FROM staged
    UNION ALL SELECT restaurant_name, first_name, food_cost, 'message' FROM msg
)
SELECT restaurant_name,
       count(*) FILTER (WHERE channel = 'file')::BIGINT AS file_visits,
       count(*) FILTER (WHERE channel = 'message')::BIGINT AS message_visits,
       CAST(coalesce(sum(food_cost) FILTER (WHERE channel = 'file'), 0) AS DECIMAL(28,2)) AS file_earnings,
       CAST(coalesce(sum(food_cost) FILTER (WHERE channel = 'message'), 0) AS DECIMAL(28,2)) AS message_earnings,
       count(DISTINCT first_name)::BIGINT AS unique_visitors_count
FROM both_channels GROUP BY restaurant_name
"""

# Order payloads ------------------------------------------------------------------

PAYLOAD_CTES = """
WITH objects AS (
    SELECT payload_id, payload FROM order_payloads
    WHERE payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT'
),
entries AS (
    SELECT o.payload_id, e.key, e.value, e.type, e.id FROM objects o, json_each(o.payload) e
),
kept AS (
    SELECT * FROM entries QUALIFY row_number() OVER (PARTITION BY payload_id, key ORDER BY id DESC) = 1
),
invalid AS (
    SELECT DISTINCT payload_id FROM kept
    WHERE type NOT IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'UHUGEINT', 'DOUBLE')
),
valid AS (
    SELECT payload_id FROM objects WHERE payload_id NOT IN (SELECT payload_id FROM invalid)
),
last_values AS (
    SELECT payload_id, key AS order_id, CAST(CAST(value AS VARCHAR) AS DECIMAL(30,12)) AS amount
    FROM kept WHERE payload_id IN (SELECT payload_id FROM valid)
)
"""

ORDER_PAYLOAD_LINES = PAYLOAD_CTES + "SELECT payload_id, order_id, amount FROM last_values"

ORDER_PAYLOAD_TOTALS = PAYLOAD_CTES + """
, totals AS (
    SELECT v.payload_id, count(l.order_id)::BIGINT AS orders,
           CAST(round(coalesce(sum(l.amount), 0), 2) AS DECIMAL(28,2)) AS total_order_value
    FROM valid v LEFT JOIN last_values l USING (payload_id) GROUP BY v.payload_id
)
SELECT p.payload_id, t.payload_id IS NOT NULL AS valid, t.orders, t.total_order_value,
       'Total order value is: ' || CAST(t.total_order_value AS VARCHAR) AS display
FROM order_payloads p LEFT JOIN totals t USING (payload_id)
"""
