"""Reference SQL (DuckDB dialect) for the main jobs, used to check them.

Each constant computes, from the raw feed tables registered under their own names, the same
answer as the job of the same name in ``feedrecon.plans.jobs``. They are written independently
of the Spark code, as plain SQL over the documented rules, and serve only as tests.
"""

# Deliveries, routing, header check, row rules, history and snapshot of both sources.
_LOAD_CTES = r"""
WITH deliveries AS (
  SELECT file_id, file_name, received_at, header,
         row_number() OVER (ORDER BY file_name, file_id) AS batch_seq
  FROM feed_files WHERE lower(file_name) LIKE '%.xlsx'
),
routed AS (
  SELECT d.*,
         (SELECT s.source_name FROM source_specs s
           WHERE contains(lower(d.file_name), lower(s.file_pattern))
           ORDER BY s.route_order LIMIT 1) AS source
  FROM deliveries d
),
checked AS (
  SELECT r.*, s.key_columns || [s.date_column] AS required,
         list_filter(s.key_columns || [s.date_column], lambda c: NOT list_contains(r.header, c)) AS missing
  FROM routed r LEFT JOIN source_specs s ON s.source_name = r.source
),
accepted AS (SELECT * FROM checked WHERE source IS NOT NULL AND len(missing) = 0),
ledger_rows AS (
  SELECT l.file_id, l.row_seq, a.batch_seq, l.tracking_no AS raw_key,
         regexp_replace(l.tracking_no, '^([0-9]+)\.0+$', '\1') AS tracking_no,
         trim(l.period_raw, ' ' || chr(9)) AS p,
         CASE WHEN list_contains(a.header, 'status') THEN l.status END AS status,
         CASE WHEN list_contains(a.header, 'amount') THEN l.amount END AS amount,
         CASE WHEN list_contains(a.header, 'weight_kg') THEN l.weight_kg END AS weight_kg,
         CASE WHEN list_contains(a.header, 'currency') THEN l.currency END AS currency,
         CASE WHEN list_contains(a.header, 'carrier') THEN l.carrier END AS carrier,
         CASE WHEN list_contains(a.header, 'order_ref') THEN l.order_ref END AS order_ref,
         CASE WHEN list_contains(a.header, 'remark') THEN l.remark END AS remark
  FROM ledger_lines l JOIN accepted a ON a.file_id = l.file_id AND a.source = 'ledger'
),
ledger_valid AS (
  SELECT file_id, row_seq, batch_seq, tracking_no,
         make_timestamp(CAST(substr(p, 1, 4) AS BIGINT), CAST(substr(p, 5, 2) AS BIGINT), 1, 0, 0, 0) AS period_raw,
         status, amount, weight_kg, currency, carrier, order_ref, remark,
         CAST(substr(p, 1, 4) AS INTEGER) AS year, CAST(substr(p, 5, 2) AS INTEGER) AS month
  FROM ledger_rows
  WHERE raw_key IS NOT NULL AND regexp_full_match(p, '[0-9]{4}(0[1-9]|1[0-2])')
),
ledger_history AS (
  SELECT tracking_no, period_raw, status, amount, weight_kg, currency, carrier, order_ref, remark, year, month
  FROM ledger_valid
  QUALIFY row_number() OVER (PARTITION BY tracking_no, year, month ORDER BY batch_seq DESC, row_seq DESC) = 1
),
ledger_snapshot AS (
  SELECT * FROM ledger_history
  QUALIFY row_number() OVER (PARTITION BY tracking_no ORDER BY year DESC, month DESC) = 1
),
invoice_rows AS (
  SELECT l.file_id, l.row_seq, a.batch_seq, l.waybill_no AS raw_key,
         regexp_replace(l.waybill_no, '^([0-9]+)\.0+$', '\1') AS waybill_no,
         regexp_replace(l.date_raw, '^\s+|\s+$', '', 'g') AS s,
         CASE WHEN list_contains(a.header, 'amount') THEN l.amount END AS amount,
         CASE WHEN list_contains(a.header, 'consignee') THEN l.consignee END AS consignee,
         CASE WHEN list_contains(a.header, 'destination') THEN l.destination END AS destination,
         CASE WHEN list_contains(a.header, 'pieces') THEN l.pieces END AS pieces,
         CASE WHEN list_contains(a.header, 'description') THEN l.description END AS description
  FROM invoice_lines l JOIN accepted a ON a.file_id = l.file_id AND a.source = 'invoice'
),
invoice_parts AS (
  SELECT *,
    CASE
      WHEN regexp_full_match(s, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        OR regexp_full_match(s, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
        OR regexp_full_match(s, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
      THEN regexp_extract(s, '^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})', ['d', 'm', 'y'])
      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?')
      THEN regexp_extract(s, '^([0-9]{4})-([0-9]{2})-([0-9]{2})', ['y', 'm', 'd'])
    END AS dmy,
    regexp_extract(s, ' ([0-9]{1,2}):([0-9]{2})(:([0-9]{2}))?$', ['h', 'mi', 'x', 'se']) AS hms
  FROM invoice_rows
),
invoice_parsed AS (
  SELECT *,
    CASE WHEN dmy IS NOT NULL THEN try_strptime(
      printf('%04d-%02d-%02d %02d:%02d:%02d',
             CAST(dmy.y AS INTEGER), CAST(dmy.m AS INTEGER), CAST(dmy.d AS INTEGER),
             CAST(coalesce(nullif(hms.h, ''), '0') AS INTEGER),
             CAST(coalesce(nullif(hms.mi, ''), '0') AS INTEGER),
             CAST(coalesce(nullif(hms.se, ''), '0') AS INTEGER)),
      '%Y-%m-%d %H:%M:%S') END AS date_raw
  FROM invoice_parts
),
invoice_valid AS (
  SELECT file_id, row_seq, batch_seq, waybill_no, date_raw, amount, consignee, destination, pieces,
         description, CAST(year(date_raw) AS INTEGER) AS year, CAST(month(date_raw) AS INTEGER) AS month
  FROM invoice_parsed WHERE raw_key IS NOT NULL AND date_raw IS NOT NULL
),
invoice_history AS (
  SELECT waybill_no, date_raw, amount, consignee, destination, pieces, description, year, month
  FROM invoice_valid
  QUALIFY row_number() OVER (PARTITION BY waybill_no, year, month ORDER BY batch_seq DESC, row_seq DESC) = 1
),
invoice_snapshot AS (
  SELECT * FROM invoice_history
  QUALIFY row_number() OVER (PARTITION BY waybill_no ORDER BY year DESC, month DESC) = 1
),
unmatched AS (
  SELECT 'ledger_only' AS gap, tracking_no AS key, year, month FROM ledger_snapshot l
  WHERE NOT EXISTS (SELECT 1 FROM invoice_snapshot i WHERE i.waybill_no = l.tracking_no)
  UNION ALL
  SELECT 'invoice_only', waybill_no, year, month FROM invoice_snapshot i
  WHERE NOT EXISTS (SELECT 1 FROM ledger_snapshot l WHERE l.tracking_no = i.waybill_no)
)
"""

FILE_DISCOVERY_SQL = _LOAD_CTES + "SELECT file_id, file_name, CAST(batch_seq AS INTEGER) AS batch_seq FROM deliveries"
SOURCE_ROUTING_SQL = _LOAD_CTES + "SELECT file_id, file_name, source FROM routed"
REQUIRED_COLUMNS_SQL = _LOAD_CTES + (
    "SELECT file_id, file_name, source, missing, header AS available FROM checked "
    "WHERE source IS NOT NULL AND len(missing) > 0"
)
INGEST_LEDGER_SQL = _LOAD_CTES + "SELECT * FROM ledger_history"
INGEST_INVOICE_SQL = _LOAD_CTES + "SELECT * FROM invoice_history"
LEDGER_SNAPSHOT_SQL = _LOAD_CTES + "SELECT * FROM ledger_snapshot"
INVOICE_SNAPSHOT_SQL = _LOAD_CTES + "SELECT * FROM invoice_snapshot"
UNION_BY_NAME_SQL = _LOAD_CTES + (
    "SELECT DISTINCT ON (file_id, row_seq) file_id, row_seq, tracking_no, period_raw, status, amount, "
    "weight_kg, currency, carrier, order_ref, remark, year, month FROM ledger_valid"
)
LEDGER_GAPS_SQL = _LOAD_CTES + (
    "SELECT * FROM ledger_snapshot l WHERE (status IS NULL OR status <> 'No Difference') "
    "AND NOT EXISTS (SELECT 1 FROM invoice_snapshot i WHERE i.waybill_no = l.tracking_no)"
)
INVOICE_GAPS_SQL = _LOAD_CTES + (
    "SELECT * FROM invoice_snapshot i "
    "WHERE NOT EXISTS (SELECT 1 FROM ledger_snapshot l WHERE l.tracking_no = i.waybill_no)"
)
OUTER_JOIN_UNMATCHED_SQL = _LOAD_CTES + "SELECT * FROM unmatched"
GAP_COUNTS_SQL = _LOAD_CTES + (
    "SELECT gap, year, month, COUNT(*) AS n FROM unmatched GROUP BY ALL"
)
STATUS_DISTRIBUTION_SQL = _LOAD_CTES + (
    "SELECT status, COUNT(*) AS n FROM ledger_snapshot WHERE month = 3 GROUP BY status "
    "UNION ALL SELECT 'TOTAL', COUNT(*) FROM ledger_snapshot WHERE month = 3"
)
STATUS_BY_MONTH_SQL = _LOAD_CTES + "SELECT year, month, status, COUNT(*) AS n FROM ledger_snapshot GROUP BY ALL"
MONTH_FILTER_SQL = _LOAD_CTES + "SELECT * FROM ledger_snapshot WHERE month = 3"
EXCLUDE_STATUS_SQL = _LOAD_CTES + (
    "SELECT * FROM ledger_snapshot WHERE status IS NULL OR status <> 'No Difference'"
)
KEY_OVERLAP_SUMMARY_SQL = _LOAD_CTES + (
    "SELECT 'both' AS side, (SELECT COUNT(*) FROM ledger_snapshot l JOIN invoice_snapshot i "
    "ON l.tracking_no = i.waybill_no) AS keys "
    "UNION ALL SELECT 'ledger_only', (SELECT COUNT(*) FROM unmatched WHERE gap = 'ledger_only') "
    "UNION ALL SELECT 'invoice_only', (SELECT COUNT(*) FROM unmatched WHERE gap = 'invoice_only')"
)
MATCH_LAG_COUNTS_SQL = _LOAD_CTES + (
    "SELECT CAST((i.year * 12 + i.month) - (l.year * 12 + l.month) AS INTEGER) AS month_diff, COUNT(*) AS n "
    "FROM ledger_snapshot l JOIN invoice_snapshot i ON l.tracking_no = i.waybill_no GROUP BY 1"
)
GAP_RATE_BY_MONTH_SQL = _LOAD_CTES + (
    "SELECT year, month, COUNT(*) AS ledger_rows, "
    "COUNT(*) FILTER (WHERE i.waybill_no IS NULL) AS unmatched, "
    "COUNT(*) FILTER (WHERE i.waybill_no IS NULL AND (status IS NULL OR status <> 'No Difference')) AS open_gaps, "
    "(COUNT(*) - COUNT(*) FILTER (WHERE i.waybill_no IS NULL)) / COUNT(*) AS match_rate "
    "FROM ledger_snapshot l LEFT JOIN (SELECT waybill_no FROM invoice_snapshot) i "
    "ON l.tracking_no = i.waybill_no GROUP BY year, month"
)
REJECT_COUNTS_SQL = _LOAD_CTES + r"""
, ledger_reasons AS (
  SELECT DISTINCT ON (l.file_id, l.row_seq) l.file_id, l.row_seq,
    CASE WHEN l.tracking_no IS NULL THEN 'null_key'
         WHEN NOT regexp_full_match(coalesce(trim(l.period_raw, ' ' || chr(9)), ''), '[0-9]{4}(0[1-9]|1[0-2])') THEN 'bad_date' END AS reason
  FROM ledger_lines l JOIN checked c ON c.file_id = l.file_id AND c.source = 'ledger'
),
invoice_reasons AS (
  SELECT DISTINCT ON (file_id, row_seq) file_id, row_seq,
    CASE WHEN raw_key IS NULL THEN 'null_key' WHEN date_raw IS NULL THEN 'bad_date' END AS reason
  FROM invoice_parsed
),
invoice_all AS (
  SELECT DISTINCT ON (l.file_id, l.row_seq) l.file_id, l.row_seq
  FROM invoice_lines l JOIN checked c ON c.file_id = l.file_id AND c.source = 'invoice'
),
reasons AS (
  SELECT * FROM ledger_reasons
  UNION ALL
  SELECT a.file_id, a.row_seq, r.reason FROM invoice_all a
  LEFT JOIN invoice_reasons r USING (file_id, row_seq)
)
SELECT c.file_id, c.source, COUNT(r.row_seq) AS rows_read, len(c.missing) > 0 AS file_rejected,
       CASE WHEN len(c.missing) > 0 THEN 0 ELSE COUNT(*) FILTER (WHERE r.reason = 'null_key') END AS null_keys,
       CASE WHEN len(c.missing) > 0 THEN 0 ELSE COUNT(*) FILTER (WHERE r.reason = 'bad_date') END AS bad_dates,
       CASE WHEN len(c.missing) > 0 THEN 0 ELSE COUNT(r.row_seq) FILTER (WHERE r.reason IS NULL) END AS valid
FROM checked c LEFT JOIN reasons r ON r.file_id = c.file_id
WHERE c.source IS NOT NULL
GROUP BY c.file_id, c.source, c.missing
"""

PARSE_YYYYMM_SQL = r"""
SELECT period_raw,
       CASE WHEN regexp_full_match(trim(period_raw, ' ' || chr(9)), '[0-9]{4}(0[1-9]|1[0-2])')
            THEN make_timestamp(CAST(substr(trim(period_raw, ' ' || chr(9)), 1, 4) AS BIGINT),
                                CAST(substr(trim(period_raw, ' ' || chr(9)), 5, 2) AS BIGINT), 1, 0, 0, 0) END AS period
FROM (SELECT DISTINCT period_raw FROM ledger_lines)
"""
KEY_TO_STRING_SQL = r"""
SELECT raw_key, regexp_replace(raw_key, '^([0-9]+)\.0+$', '\1') AS canonical
FROM (SELECT tracking_no AS raw_key FROM ledger_lines UNION SELECT waybill_no FROM invoice_lines)
WHERE raw_key IS NOT NULL
"""
PARSE_DAY_FIRST_SQL = _LOAD_CTES.replace(
    "FROM invoice_lines l JOIN accepted a ON a.file_id = l.file_id AND a.source = 'invoice'",
    "FROM invoice_lines l JOIN accepted a ON a.file_id = l.file_id AND a.source = 'invoice' "
    "UNION ALL SELECT NULL, NULL, NULL, NULL, NULL, regexp_replace(d, '^\\s+|\\s+$', '', 'g'), "
    "NULL, NULL, NULL, NULL, NULL FROM (SELECT DISTINCT date_raw AS d FROM invoice_lines)",
) + r"""
SELECT DISTINCT l.date_raw, p.date_raw AS parsed
FROM (SELECT DISTINCT date_raw FROM invoice_lines) l
LEFT JOIN (SELECT DISTINCT s, date_raw FROM invoice_parsed WHERE file_id IS NULL) p
  ON p.s = regexp_replace(l.date_raw, '^\s+|\s+$', '', 'g')
"""
DROP_NULL_KEYS_SQL = _LOAD_CTES + (
    "SELECT DISTINCT ON (file_id, row_seq) file_id, row_seq, raw_key AS tracking_no FROM ledger_rows "
    "WHERE raw_key IS NOT NULL"
)
DROP_BAD_DATES_SQL = _LOAD_CTES + (
    "SELECT DISTINCT ON (file_id, row_seq) file_id, row_seq, period_raw AS period FROM ledger_valid"
)
_VALID_SHEET_ROWS = r"""
, valid_sheet AS (
  SELECT DISTINCT ON (file_id, row_seq) 'ledger' AS source, file_id, row_seq, tracking_no AS key, year, month FROM ledger_valid
  UNION ALL
  SELECT DISTINCT ON (file_id, row_seq) 'invoice', file_id, row_seq, waybill_no, year, month FROM invoice_valid
)
"""
PERIOD_COUNTS_SQL = _LOAD_CTES + _VALID_SHEET_ROWS + (
    "SELECT file_id, source, year, month, COUNT(*) AS n FROM valid_sheet GROUP BY ALL"
)
DELIVERY_MANIFEST_SQL = _LOAD_CTES + _VALID_SHEET_ROWS + r"""
SELECT c.file_id, c.file_name, c.source, CAST(c.batch_seq AS INTEGER) AS batch_seq, c.received_at,
       COUNT(v.row_seq) AS valid, CAST(COUNT(DISTINCT v.year * 100 + v.month) AS INTEGER) AS months,
       CAST(MIN(v.year * 100 + v.month) AS INTEGER) AS first_period,
       CAST(MAX(v.year * 100 + v.month) AS INTEGER) AS last_period
FROM checked c LEFT JOIN valid_sheet v ON v.file_id = c.file_id
WHERE c.source IS NOT NULL
GROUP BY c.file_id, c.file_name, c.source, c.batch_seq, c.received_at
"""
DUPLICATE_KEYS_IN_DELIVERY_SQL = _LOAD_CTES + _VALID_SHEET_ROWS + (
    "SELECT source, file_id, key, COUNT(*) AS rows, CAST(COUNT(DISTINCT (year, month)) AS INTEGER) AS months "
    "FROM valid_sheet GROUP BY source, file_id, key HAVING COUNT(*) >= 2"
)
SUPERSEDED_ROWS_SQL = _LOAD_CTES + r"""
, ranked AS (
  SELECT DISTINCT ON (file_id, row_seq) file_id, row_seq, batch_seq, tracking_no, year, month FROM ledger_valid
), winners AS (
  SELECT tracking_no, year, month, arg_max(file_id, batch_seq * 10000000 + row_seq) AS wf,
         arg_max(row_seq, batch_seq * 10000000 + row_seq) AS wr
  FROM ranked GROUP BY ALL
)
SELECT r.file_id, r.row_seq, r.tracking_no, r.year, r.month, w.wf AS winner_file_id, w.wr AS winner_row_seq
FROM ranked r JOIN winners w USING (tracking_no, year, month)
WHERE NOT (r.file_id = w.wf AND r.row_seq = w.wr)
"""
KEY_MONTH_SPREAD_SQL = _LOAD_CTES + (
    "SELECT tracking_no, CAST(COUNT(*) AS INTEGER) AS months, CAST(MIN(year * 100 + month) AS INTEGER) AS first_period, "
    "CAST(MAX(year * 100 + month) AS INTEGER) AS last_period FROM ledger_history GROUP BY tracking_no HAVING COUNT(*) >= 2"
)
CROSS_MONTH_MATCHES_SQL = _LOAD_CTES + (
    "SELECT l.tracking_no AS key, l.year AS ledger_year, l.month AS ledger_month, i.year AS invoice_year, "
    "i.month AS invoice_month, CAST((i.year * 12 + i.month) - (l.year * 12 + l.month) AS INTEGER) AS month_diff "
    "FROM ledger_snapshot l JOIN invoice_snapshot i ON l.tracking_no = i.waybill_no "
    "WHERE (i.year * 12 + i.month) <> (l.year * 12 + l.month)"
)
MONTH_REOPEN_LOG_SQL = _LOAD_CTES + (
    "SELECT v.year, v.month, COUNT(DISTINCT v.file_id) AS deliveries, MIN(d.received_at) AS first_received, "
    "MAX(d.received_at) AS last_received FROM ledger_valid v JOIN deliveries d USING (file_id) GROUP BY v.year, v.month"
)
SCHEMA_DRIFT_REPORT_SQL = _LOAD_CTES + r"""
, routed_files AS (SELECT * FROM checked WHERE source IS NOT NULL),
cols AS (SELECT DISTINCT source, file_id, batch_seq, unnest(header) AS column_name FROM routed_files)
SELECT c.source, c.column_name, COUNT(*) AS files,
       (SELECT COUNT(*) FROM routed_files r WHERE r.source = c.source) - COUNT(*) AS missing_files,
       CAST(MIN(batch_seq) AS INTEGER) AS first_batch, CAST(MAX(batch_seq) AS INTEGER) AS last_batch
FROM cols c GROUP BY c.source, c.column_name
"""
BACKDATED_CORRECTIONS_SQL = _LOAD_CTES + r"""
, last_arrival AS (
  SELECT tracking_no, arg_max(file_id, batch_seq * 10000000 + row_seq) AS last_file_id,
         arg_max(year, batch_seq * 10000000 + row_seq) AS last_year,
         arg_max(month, batch_seq * 10000000 + row_seq) AS last_month
  FROM ledger_valid GROUP BY tracking_no
)
SELECT a.tracking_no, a.last_file_id, a.last_year, a.last_month, s.year AS snapshot_year, s.month AS snapshot_month
FROM last_arrival a JOIN ledger_snapshot s USING (tracking_no)
WHERE a.last_year * 12 + a.last_month < s.year * 12 + s.month
"""
KEY_VARIANT_CANDIDATES_SQL = _LOAD_CTES + r"""
, loose_unmatched AS (
  SELECT gap, key, regexp_replace(upper(regexp_replace(key, '^\s+|\s+$', '', 'g')), '^([0-9]+)\.0+$', '\1') AS lk
  FROM unmatched
), others AS (
  SELECT 'invoice_only' AS gap, tracking_no AS other_key FROM ledger_snapshot
  UNION ALL SELECT 'ledger_only', waybill_no FROM invoice_snapshot
)
SELECT u.gap, u.key, o.other_key FROM loose_unmatched u JOIN others o
  ON o.gap = u.gap
 AND regexp_replace(upper(regexp_replace(o.other_key, '^\s+|\s+$', '', 'g')), '^([0-9]+)\.0+$', '\1') = u.lk
"""
PERIOD_SUMMARY_SQL = _LOAD_CTES + (
    "SELECT printf('%04d-%02d', year, month) AS period, gap, COUNT(*) AS n FROM unmatched GROUP BY ALL"
)
HOT_KEYS_SQL = r"""
WITH rows AS (
  SELECT DISTINCT ON (file_id, row_seq) 'ledger' AS source, tracking_no AS key FROM ledger_lines WHERE tracking_no IS NOT NULL
  UNION ALL
  SELECT DISTINCT ON (file_id, row_seq) 'invoice', waybill_no FROM invoice_lines WHERE waybill_no IS NOT NULL
), per_key AS (
  SELECT source, key, COUNT(*) AS n FROM rows GROUP BY source, key
), counts AS (
  SELECT source, key, n, n / SUM(n) OVER (PARTITION BY source) AS share FROM per_key
)
SELECT source, CAST(rank AS INTEGER) AS rank, key, n, share FROM (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY n DESC, key) AS rank FROM counts
) WHERE rank <= 20
"""
REJECT_ROWS_SQL = REJECT_COUNTS_SQL.split("SELECT c.file_id, c.source, COUNT(r.row_seq)")[0] + r"""
, raw AS (
  SELECT DISTINCT ON (l.file_id, l.row_seq) 'ledger' AS source, l.file_id, l.row_seq, l.tracking_no AS raw_key,
         l.period_raw AS raw_date, len(c.missing) > 0 AS rejected
  FROM ledger_lines l JOIN checked c ON c.file_id = l.file_id AND c.source = 'ledger'
  UNION ALL
  SELECT DISTINCT ON (l.file_id, l.row_seq) 'invoice', l.file_id, l.row_seq, l.waybill_no, l.date_raw, len(c.missing) > 0
  FROM invoice_lines l JOIN checked c ON c.file_id = l.file_id AND c.source = 'invoice'
)
SELECT w.source, w.file_id, w.row_seq,
       CASE WHEN w.rejected THEN 'missing_column' ELSE r.reason END AS reason, w.raw_key, w.raw_date
FROM raw w LEFT JOIN reasons r ON r.file_id = w.file_id AND r.row_seq = w.row_seq
WHERE w.rejected OR r.reason IS NOT NULL
"""
ROW_COUNT_SQL = _LOAD_CTES + (
    "SELECT 'ledger' AS source, (SELECT COUNT(*) FROM ledger_snapshot) AS snapshot_rows, "
    "(SELECT COUNT(*) FROM ledger_history) AS history_rows "
    "UNION ALL SELECT 'invoice', (SELECT COUNT(*) FROM invoice_snapshot), (SELECT COUNT(*) FROM invoice_history)"
)
INGEST_BATCH_SQL = _LOAD_CTES + (
    "SELECT 'ledger' AS source, year, month, COUNT(*) AS n, COUNT(DISTINCT tracking_no) AS keys "
    "FROM ledger_history GROUP BY year, month "
    "UNION ALL SELECT 'invoice', year, month, COUNT(*), COUNT(DISTINCT waybill_no) FROM invoice_history GROUP BY year, month"
)

# Parsing as a source without a configured format: ISO first, otherwise month first.
PARSE_INFERRED_SQL = PARSE_DAY_FIRST_SQL.replace(
    "THEN regexp_extract(s, '^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})', ['d', 'm', 'y'])",
    "THEN regexp_extract(s, '^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]{4})', ['m', 'd', 'y'])",
)
