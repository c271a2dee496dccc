"""Reference SQL (DuckDB) for the VIN statistics and vehicle report loads and
the warehouse views, used to test the Spark plans.

The constants are self-contained queries over the tables registered under
their own names; run time 2024-04-01 00:00:00.
"""

from __future__ import annotations

from lotflow.plans.auctions_sql import RUN_TS_SQL, clean_sql, parse_integer_sql
from lotflow.schemas import CONTACT_SUMMARY_KEYS, VEHICLE_INFO_KEYS
from lotflow.sources.feeds_sql import COUNTED_PAGES_CTES, elements_cte

_RUN_TS_TEXT = "'2024-04-01 00:00:00'"

VIN_STATS_CTES = f"""{COUNTED_PAGES_CTES}, {elements_cte("vin_stats")},
scanned AS (
  SELECT el.page_id, el.dealer_id, el.request_date AS date, el.pos, el.page_no,
         json_extract_string(e, '$.vin') AS vin,
         json_extract_string(e, '$.vdps') AS vdps,
         json_extract_string(e, '$.srps') AS srps,
         d.dealer_ord
  FROM elements el
  LEFT JOIN (SELECT DISTINCT dealer_id, dealer_ord FROM dealers WHERE feed = 'vin_stats') d
    USING (dealer_id)),
winners AS (
  SELECT * FROM scanned
  WHERE vin IS NULL OR (date, dealer_ord) = (
    SELECT min((s2.date, s2.dealer_ord)) FROM scanned s2 WHERE s2.vin = scanned.vin AND s2.date = scanned.date))
"""

_CARGURU_LANDING = f"""
  {clean_sql("vdps", ",")} AS vdp, {clean_sql("srps", ",")} AS srp, 'carguru' AS source,
  {clean_sql("vin", ",")} AS vin, strftime(date, '%Y-%m-%d') AS date_occurred,
  {_RUN_TS_TEXT} AS date_entered
"""

LANDING_VIEWS_CARGURU_SQL = f"WITH {VIN_STATS_CTES} SELECT {_CARGURU_LANDING} FROM scanned"

DEALER_FIRST_BATCH_WINS_SQL = f"WITH {VIN_STATS_CTES} SELECT page_id, pos, dealer_id, date, vin FROM winners"

LOAD_VIN_STATS_VIEWS_SQL = f"""
WITH {VIN_STATS_CTES},
landing AS (SELECT {_CARGURU_LANDING} FROM winners),
typed AS (SELECT {parse_integer_sql("vdp")} AS vdp, {parse_integer_sql("srp")} AS srp, source, vin,
                 CAST(date_occurred AS DATE) AS date_occurred, CAST(date_entered AS TIMESTAMP) AS date_created
          FROM landing)
SELECT * FROM typed t WHERE NOT EXISTS (
  SELECT 1 FROM daily_views v WHERE v.source = 'carguru'
    AND v.vin IS NOT DISTINCT FROM t.vin AND v.date_occurred = t.date_occurred)
"""

# --- vehicle report -----------------------------------------------------------

def _report_field(k: str) -> str:
    obj = "vehicleInfo" if k in VEHICLE_INFO_KEYS else "contactSummary"
    return clean_sql(f"json_extract_string(e, '$.{obj}.{k}')", ",")


REPORT_CTES = f"""{COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")},
landing AS (
  SELECT el.page_id, el.pos, el.page_no, el.request_date, d.dealer_ord,
         strftime(el.request_date, '%Y-%m-%d 00:00:00') AS date_occurred,
         {_report_field("classifiedAdId")} AS classifiedadid,
         'cars.com' AS source,
         {_report_field("stockNumber")} AS stocknumber,
         {_report_field("vehicleYear")} AS vehicleyear,
         {_RUN_TS_TEXT} AS date_entered,
         {", ".join(f"{_report_field(k)} AS {k.lower()}" for k in VEHICLE_INFO_KEYS[3:])},
         {_report_field("searchViews")} AS srp,
         {_report_field("detailViews")} AS vdp,
         {_report_field("conversionRate")} AS conversionrate,
         {_report_field("totalContacts")} AS totalcontacts
  FROM elements el
  LEFT JOIN (SELECT DISTINCT dealer_id, dealer_ord FROM dealers WHERE feed = 'vehicle_report') d
    USING (dealer_id)
  WHERE json_type(e, '$.vehicleInfo') = 'OBJECT')
"""

LANDING_VIEWS_CARS_COM_COLUMNS = (
    "date_occurred, classifiedadid, source, stocknumber, vehicleyear, date_entered, vehiclemake, "
    "vehiclemodel, vin, stocktype, vehiclestatus, listingprice, numberofphotos, sellernotes, currentage, "
    "deletedage, deletedlastleadtype, deletedlastleaddatetime, srp, vdp, conversionrate, totalcontacts")

LANDING_VIEWS_CARS_COM_SQL = f"WITH {REPORT_CTES} SELECT {LANDING_VIEWS_CARS_COM_COLUMNS} FROM landing"

LOAD_REPORT_VIEWS_SQL = f"""
WITH {REPORT_CTES},
typed AS (SELECT {parse_integer_sql("vdp")} AS vdp, {parse_integer_sql("srp")} AS srp, source, vin,
                 CAST(CAST(date_occurred AS TIMESTAMP) AS DATE) AS date_occurred,
                 CAST(date_entered AS TIMESTAMP) AS date_created, request_date, dealer_ord
          FROM landing),
fresh AS (SELECT * FROM typed t WHERE NOT EXISTS (
            SELECT 1 FROM daily_views v WHERE v.vin IS NOT DISTINCT FROM t.vin
              AND v.source = t.source AND v.date_occurred = t.date_occurred))
SELECT vdp, srp, source, vin, date_occurred, date_created FROM fresh
QUALIFY vin IS NULL
  OR (request_date, dealer_ord) = min((request_date, dealer_ord)) OVER (PARTITION BY vin, source, date_occurred)
"""

FIRST_NON_NULL_MERGE_SQL = f"""
WITH {REPORT_CTES}
SELECT vin,
  arg_min(vehiclemake, (request_date, dealer_ord, page_no, pos, page_id)) FILTER (WHERE vehiclemake IS NOT NULL) AS make,
  arg_min(vehiclemodel, (request_date, dealer_ord, page_no, pos, page_id)) FILTER (WHERE vehiclemodel IS NOT NULL) AS model,
  arg_min(vehicleyear, (request_date, dealer_ord, page_no, pos, page_id)) FILTER (WHERE vehicleyear IS NOT NULL) AS year
FROM landing GROUP BY vin
"""

REPORT_DIMENSION_CTES = f"""
make_cands AS (SELECT upper(trim(vehiclemake, ' ')) AS name, min((request_date, dealer_ord)) AS first_batch
               FROM landing WHERE vehiclemake IS NOT NULL GROUP BY 1),
make_fresh AS (SELECT * FROM make_cands c WHERE NOT EXISTS (
                 SELECT 1 FROM car_make m WHERE upper(trim(m.name, ' ')) = c.name)),
new_makes AS (
  SELECT CAST((SELECT coalesce(max(id_car_make), 0) FROM car_make)
              + row_number() OVER (ORDER BY first_batch, name) AS BIGINT) AS id_car_make,
         name, 1 AS id_car_type, {RUN_TS_SQL} AS date_created, {RUN_TS_SQL} AS date_updated
  FROM make_fresh),
all_makes AS (SELECT id_car_make, name FROM car_make UNION ALL SELECT id_car_make, name FROM new_makes),
make_ids AS (SELECT upper(trim(name, ' ')) AS norm, max(id_car_make) AS id_car_make FROM all_makes GROUP BY 1),
model_cands AS (
  SELECT k.id_car_make, upper(trim(l.vehiclemodel, ' ')) AS name, min((l.request_date, l.dealer_ord)) AS first_batch
  FROM landing l JOIN make_ids k ON upper(trim(l.vehiclemake, ' ')) = k.norm
  WHERE l.vehiclemake IS NOT NULL AND l.vehiclemodel IS NOT NULL GROUP BY 1, 2),
model_fresh AS (SELECT * FROM model_cands c WHERE NOT EXISTS (
                  SELECT 1 FROM car_model m WHERE m.id_car_make = c.id_car_make
                    AND upper(trim(m.name, ' ')) = c.name)),
new_models AS (
  SELECT CAST((SELECT coalesce(max(id_car_model), 0) FROM car_model)
              + row_number() OVER (ORDER BY first_batch, id_car_make, name) AS BIGINT) AS id_car_model,
         id_car_make, name, 1 AS id_car_type, {RUN_TS_SQL} AS date_created, {RUN_TS_SQL} AS date_updated
  FROM model_fresh)
"""

LOAD_REPORT_MAKES_SQL = f"WITH {REPORT_CTES}, {REPORT_DIMENSION_CTES} SELECT * FROM new_makes"

LOAD_REPORT_MODELS_SQL = f"WITH {REPORT_CTES}, {REPORT_DIMENSION_CTES} SELECT * FROM new_models"

LOAD_REPORT_VEHICLES_SQL = f"""
WITH {REPORT_CTES}, {REPORT_DIMENSION_CTES},
all_models AS (SELECT id_car_model, id_car_make, name FROM car_model
               UNION ALL SELECT id_car_model, id_car_make, name FROM new_models),
dim AS (SELECT md.id_car_model, md.id_car_make, mk.name AS make, md.name AS model
        FROM all_models md JOIN all_makes mk USING (id_car_make)),
model_ids AS (SELECT upper(trim(make, ' ')) AS make_norm, upper(trim(model, ' ')) AS model_norm,
                     max(id_car_model) AS model_id,
                     arg_max(id_car_make, id_car_model) AS make_id
              FROM dim GROUP BY 1, 2),
per_batch AS (
  SELECT request_date, dealer_ord, vin,
    arg_min(vehiclemake, (page_no, pos, page_id)) FILTER (WHERE vehiclemake IS NOT NULL) AS make,
    arg_min(vehiclemodel, (page_no, pos, page_id)) FILTER (WHERE vehiclemodel IS NOT NULL) AS model,
    arg_min(vehicleyear, (page_no, pos, page_id)) FILTER (WHERE vehicleyear IS NOT NULL) AS year
  FROM landing WHERE vin IS NOT NULL GROUP BY request_date, dealer_ord, vin),
resolved AS (SELECT p.*, i.make_id, i.model_id FROM per_batch p
             JOIN model_ids i ON upper(trim(p.make, ' ')) = i.make_norm AND upper(trim(p.model, ' ')) = i.model_norm),
fresh AS (SELECT * FROM resolved r WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vin = r.vin))
SELECT vin, make_id, model_id, {parse_integer_sql("year")} AS model_year,
       CAST(NULL AS VARCHAR) AS engine_description, {RUN_TS_SQL} AS date_updated, {RUN_TS_SQL} AS date_created
FROM fresh
QUALIFY (request_date, dealer_ord) = min((request_date, dealer_ord)) OVER (PARTITION BY vin)
"""

# --- warehouse views ------------------------------------------------------------

VEHICLE_DIMENSION_VIEW_SQL = """
SELECT v.vin, v.model_year, m.name AS make, md.name AS model
FROM vehicles v
LEFT JOIN car_make m ON m.id_car_make = v.make_id
LEFT JOIN car_model md ON md.id_car_model = v.model_id
"""

DAILY_VIEWS_BY_MAKE_SQL = """
SELECT dv.date_occurred, dv.source, m.name AS make,
       CAST(sum(dv.vdp) AS BIGINT) AS vdp, CAST(sum(dv.srp) AS BIGINT) AS srp, count(*) AS rows
FROM daily_views dv
LEFT JOIN vehicles v ON v.vin = dv.vin
LEFT JOIN car_make m ON m.id_car_make = v.make_id
GROUP BY dv.date_occurred, dv.source, m.name
"""

MAKE_MODEL_DIMENSION_SQL = """
SELECT md.id_car_model, md.id_car_make, m.name AS make, md.name AS model
FROM car_model md JOIN car_make m ON m.id_car_make = md.id_car_make
"""

ANTI_JOIN_EXACT_SQL = f"""
WITH {REPORT_CTES}
SELECT DISTINCT vin FROM landing l
WHERE vin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE v.vin = l.vin)
"""

ANTI_JOIN_SCOPED_SQL = f"""
WITH {VIN_STATS_CTES},
pairs AS (SELECT DISTINCT {clean_sql("vin", ",")} AS vin, date AS date_occurred FROM scanned)
SELECT * FROM pairs p WHERE NOT EXISTS (
  SELECT 1 FROM daily_views v WHERE v.source = 'carguru'
    AND v.vin IS NOT DISTINCT FROM p.vin AND v.date_occurred = p.date_occurred)
"""

LANDING_CSV_EXPORT_SQL = LANDING_VIEWS_CARGURU_SQL

VIN_STATS_ARCHIVE_MERGE_SQL = f"""
WITH {VIN_STATS_CTES},
cleaned AS (
  SELECT s.page_id, s.pos, s.dealer_id, s.date, {clean_sql("s.vin", ",")} AS vin,
         {clean_sql("s.vdps", ",")} AS vdps, {clean_sql("s.srps", ",")} AS srps, el.e
  FROM scanned s JOIN elements el ON el.page_id = s.page_id AND el.pos = s.pos)
SELECT dealer_id, date, vin, vdps, srps,
       map_from_entries(list_transform(json_keys(e), lambda k: struct_pack(
         k := k, v := {clean_sql("json_extract_string(e, '$.\"' || k || '\"')", ",")}))) AS fields
FROM cleaned
QUALIFY row_number() OVER (PARTITION BY dealer_id, date, vin ORDER BY page_id, pos) = 1
"""

REPORT_ARCHIVE_MERGE_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT DISTINCT dealer_id, strftime(request_date, '%Y-%m-%d 00:00:00') AS date,
       {", ".join(f"{_report_field(k)} AS {k}" for k in VEHICLE_INFO_KEYS + CONTACT_SUMMARY_KEYS)}
FROM elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'
"""

DEDUP_ALL_COLUMNS_SQL = f"""
WITH {REPORT_CTES}
SELECT vin, date_occurred, classifiedadid, stocknumber, srp, vdp, sellernotes, count(*) AS n
FROM landing GROUP BY {LANDING_VIEWS_CARS_COM_COLUMNS}
"""

SELECT_COLUMNS_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT CAST(request_date AS TIMESTAMP) AS date_occurred,
       json_extract_string(e, '$.vehicleInfo.classifiedAdId') AS classifiedadid, 'cars.com' AS source,
       json_extract_string(e, '$.vehicleInfo.stockNumber') AS stocknumber,
       json_extract_string(e, '$.vehicleInfo.vehicleYear') AS vehicleyear,
       TIMESTAMP '2024-04-01 00:00:00' AS date_entered,
       {", ".join(f"json_extract_string(e, '$.vehicleInfo.{k}') AS {k.lower()}" for k in VEHICLE_INFO_KEYS[3:])},
       json_extract_string(e, '$.contactSummary.searchViews') AS srp,
       json_extract_string(e, '$.contactSummary.detailViews') AS vdp,
       json_extract_string(e, '$.contactSummary.conversionRate') AS conversionrate,
       json_extract_string(e, '$.contactSummary.totalContacts') AS totalcontacts
FROM elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'
"""

AUDIT_COLUMNS_SQL = f"""
WITH {REPORT_CTES}
SELECT DISTINCT upper(trim(vehiclemake, ' ')) AS name, 1 AS id_car_type,
       {RUN_TS_SQL} AS date_created, {RUN_TS_SQL} AS date_updated
FROM landing WHERE vehiclemake IS NOT NULL
"""

MAKE_MODEL_LOOKUP_SQL = f"""
WITH {REPORT_CTES},
merged AS (
  SELECT vin,
    arg_min(vehiclemake, (request_date, dealer_ord, page_no, pos, page_id)) FILTER (WHERE vehiclemake IS NOT NULL) AS make,
    arg_min(vehiclemodel, (request_date, dealer_ord, page_no, pos, page_id)) FILTER (WHERE vehiclemodel IS NOT NULL) AS model
  FROM landing WHERE vin IS NOT NULL GROUP BY vin),
dim AS (SELECT md.id_car_model, md.id_car_make, mk.name AS make, md.name AS model
        FROM car_model md JOIN car_make mk USING (id_car_make)),
ids AS (SELECT upper(trim(make, ' ')) AS make_norm, upper(trim(model, ' ')) AS model_norm,
               max(id_car_model) AS model_id, arg_max(id_car_make, id_car_model) AS make_id
        FROM dim GROUP BY 1, 2)
SELECT m.vin, i.make_id, i.model_id FROM merged m
JOIN ids i ON upper(trim(m.make, ' ')) = i.make_norm AND upper(trim(m.model, ' ')) = i.model_norm
"""

STRINGIFY_COLUMNS_SQL = """
SELECT CAST(vdp AS VARCHAR) AS vdp, CAST(srp AS VARCHAR) AS srp, source, vin,
       strftime(date_occurred, '%Y-%m-%d') AS date_occurred,
       CASE WHEN microsecond(date_created) % 1000000 = 0 THEN strftime(date_created, '%Y-%m-%d %H:%M:%S')
            ELSE rtrim(strftime(date_created, '%Y-%m-%d %H:%M:%S.%f'), '0') END AS date_created
FROM daily_views
"""

TABLE_APPEND_SQL = f"""
WITH new_rows AS ({LOAD_VIN_STATS_VIEWS_SQL})
SELECT vdp, srp, source, vin, date_occurred, date_created FROM daily_views
UNION ALL SELECT vdp, srp, source, vin, date_occurred, date_created FROM new_rows
"""

VIN_STATS_SCAN_SQL = f"""
WITH {VIN_STATS_CTES}
SELECT s.page_id, s.dealer_id, s.date, s.pos, s.vin, s.vdps, s.srps,
       map_from_entries(list_transform(json_keys(el.e), lambda k: struct_pack(
         k := k, v := json_extract_string(el.e, '$."' || k || '"')))) AS fields
FROM scanned s JOIN elements el ON el.page_id = s.page_id AND el.pos = s.pos
"""

PARSE_INTEGER_SQL = f"""
WITH {VIN_STATS_CTES},
t AS (SELECT DISTINCT vdps AS raw FROM scanned WHERE vdps IS NOT NULL
      UNION SELECT DISTINCT srps FROM scanned WHERE srps IS NOT NULL)
SELECT raw, {parse_integer_sql("raw")} AS value, {parse_integer_sql("raw")} IS NOT NULL AS ok FROM t
"""

ARCHIVE_PARTITIONED_WRITE_SQL = f"""
WITH archived AS ({VIN_STATS_ARCHIVE_MERGE_SQL})
SELECT dealer_id, strftime(date, '%Y-%m-%d') AS date, vin, vdps, srps FROM archived
"""

VEHICLE_REPORT_FLATTEN_SQL = f"""
WITH {COUNTED_PAGES_CTES}, {elements_cte("vehicle_report")}
SELECT page_id, pos, CAST(request_date AS TIMESTAMP) AS date,
       {", ".join(f"json_extract_string(e, '$.vehicleInfo.{k}') AS {k}" for k in VEHICLE_INFO_KEYS)},
       {", ".join(f"json_extract_string(e, '$.contactSummary.{k}') AS {k}" for k in CONTACT_SUMMARY_KEYS)}
FROM elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'
"""
