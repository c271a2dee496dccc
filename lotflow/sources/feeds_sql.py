"""Reference SQL (DuckDB) for page checks and scans, used to test the Spark plans.

Each constant is one self-contained query over the tables registered under
their own names (``feed_pages`` ...).
"""

from __future__ import annotations

# Body checks: a JSON object holding the feed's element list.
_LIST_PATH = {
    "auctions": "$.listings",
    "vin_stats": "$.vin_stats",
    "vehicle_report": "$.TotalMetricsResult.vehicleDetailsResult",
}

BODY_OK = (
    "CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN "
    + "CASE feed "
    + " ".join(f"WHEN '{f}' THEN coalesce(json_type(body, '{p}') = 'ARRAY', false)" for f, p in _LIST_PATH.items())
    + " ELSE false END ELSE false END"
)

# Metadata of every page, its dealer-day's first stored report 404, and the
# counted pages (latest copy, before that 404).
COUNTED_PAGES_CTES = f"""
meta AS (
  SELECT page_id, feed, dealer_id, request_date, page_no, status, fetched_at, body,
         {BODY_OK} AS body_ok
  FROM feed_pages),
days AS (
  SELECT feed, dealer_id, request_date,
         min(CASE WHEN feed = 'vehicle_report' AND status = 404 THEN page_no END) AS cut
  FROM meta GROUP BY feed, dealer_id, request_date),
latest AS (
  SELECT * FROM meta
  QUALIFY row_number() OVER (PARTITION BY feed, dealer_id, request_date, page_no
                             ORDER BY fetched_at DESC, page_id DESC) = 1),
counted AS (
  SELECT l.*,
         CASE WHEN l.feed = 'auctions' THEN NULL
              WHEN l.status = 404 THEN 'not_found'
              WHEN l.status = 401 THEN 'unauthorized'
              WHEN l.status <> 200 THEN 'bad_status'
              WHEN NOT l.body_ok THEN 'bad_body' END AS fail
  FROM latest l JOIN days d USING (feed, dealer_id, request_date)
  WHERE d.cut IS NULL OR l.page_no < d.cut),
day_agg AS (
  SELECT feed, dealer_id, request_date, count(*) AS pages,
         arg_min(fail, page_no) FILTER (WHERE fail IS NOT NULL) AS first_fail
  FROM counted GROUP BY feed, dealer_id, request_date),
checks AS (
  SELECT d.feed, d.dealer_id, d.request_date,
         CASE WHEN d.feed = 'vehicle_report' AND d.cut = 1 THEN 'not_found' ELSE a.first_fail END AS reason,
         CAST(coalesce(a.pages, 0) AS INTEGER) AS pages
  FROM days d LEFT JOIN day_agg a USING (feed, dealer_id, request_date)),
accepted_pages AS (
  SELECT c.* FROM counted c JOIN checks k USING (feed, dealer_id, request_date)
  WHERE k.reason IS NULL AND c.status = 200 AND c.body_ok)
"""

FEED_RESPONSE_CHECK_SQL = f"""
WITH {COUNTED_PAGES_CTES}
SELECT feed, dealer_id, request_date, reason IS NULL AS accepted, reason, pages FROM checks
"""

FEED_PAGE_CUTOFF_SQL = """
WITH report AS (SELECT * FROM feed_pages WHERE feed = 'vehicle_report'),
cut AS (SELECT dealer_id, request_date, min(page_no) AS c FROM report WHERE status = 404
        GROUP BY dealer_id, request_date)
SELECT r.page_id, r.dealer_id, r.request_date, r.page_no, r.status
FROM report r LEFT JOIN cut USING (dealer_id, request_date)
WHERE cut.c IS NULL OR r.page_no < cut.c
"""


def elements_cte(feed: str, name: str = "elements") -> str:
    """One row per list element (``e`` as JSON, 1-based ``pos``) of accepted pages."""
    path = _LIST_PATH[feed]
    return f"""
{name}_idx AS (
  SELECT page_id, dealer_id, request_date, page_no, fetched_at, body,
         unnest(range(CAST(json_array_length(body, '{path}') AS BIGINT))) AS i
  FROM accepted_pages WHERE feed = '{feed}'),
{name} AS (
  SELECT page_id, dealer_id, request_date, page_no, fetched_at, CAST(i + 1 AS INTEGER) AS pos,
         json_extract(body, '{path}[' || i || ']') AS e
  FROM {name}_idx)
"""


AUCTION_FEED_SCAN_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("auctions")}
SELECT page_id, request_date, page_no, pos,
       json_extract_string(e, '$.saleInformation.auctionId') AS auction_id,
       json_extract_string(e, '$.vehicleInformation.vin') AS vin
FROM elements
"""

VEHICLE_REPORT_SCAN_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT page_id, dealer_id, CAST(request_date AS TIMESTAMP) AS date, page_no, pos,
       coalesce(json_type(e, '$.vehicleInfo') = 'OBJECT', false) AS has_vehicle,
       json_extract_string(e, '$.vehicleInfo.vin') AS vin,
       json_extract_string(e, '$.contactSummary.searchViews') AS search_views,
       json_extract_string(e, '$.contactSummary.detailViews') AS detail_views
FROM elements
"""


_URLS = "json_extract_string(e, '$.vehicleInformation.images[*].largeUrl')"
_SELLER_TYPES = "json_extract_string(e, '$.vehicleInformation.sellerTypes[*]')"

PACK_LIST_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("auctions")}
SELECT page_id, pos,
       coalesce(array_to_string(list_filter({_URLS}, lambda x: x IS NOT NULL), '||||'), '') AS images,
       coalesce(array_to_string(list_filter({_SELLER_TYPES}, lambda x: x IS NOT NULL), '||||'), '') AS seller_types,
       CAST(coalesce(len(list_filter({_URLS}, lambda x: x IS NOT NULL)), 0) AS INTEGER) AS n_images
FROM elements
"""

ARRAY_FIRST_NON_NULL_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("auctions")}
SELECT page_id, pos, list_filter({_URLS}, lambda x: x IS NOT NULL)[1] AS first_image
FROM elements
"""

JSON_PATH_GET_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT page_id, pos,
       json_extract_string(e, '$.vehicleInfo.vehicleStatus') AS status,
       json_extract_string(e, '$.contactSummary.totalContacts') AS contacts
FROM elements
"""

DROP_MISSING_VEHICLE_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT dealer_id, CAST(request_date AS TIMESTAMP) AS date,
       count(*) FILTER (WHERE json_type(e, '$.vehicleInfo') = 'OBJECT') AS kept,
       count(*) FILTER (WHERE coalesce(json_type(e, '$.vehicleInfo'), 'NULL') <> 'OBJECT') AS skipped
FROM elements GROUP BY dealer_id, request_date
"""

RENAME_COLUMNS_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vin_stats")}
SELECT page_id, pos, json_extract_string(e, '$.vin') AS vin, json_extract_string(e, '$.vdps') AS vdp,
       json_extract_string(e, '$.srps') AS srp, request_date AS date_occurred
FROM elements
"""

STAMP_LINEAGE_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT page_id, pos, 'cars.com' AS source, TIMESTAMP '2024-04-01 00:00:00' AS date_entered
FROM elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'
"""
