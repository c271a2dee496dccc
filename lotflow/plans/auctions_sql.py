"""Reference SQL (DuckDB) for the auction landing, staging and inserts.

Used to test the Spark plans.  The constants are self-contained queries over
the tables registered under their own names; run time 2024-04-01 00:00:00.
"""

from __future__ import annotations

from lotflow.schemas import AUCTION_COLUMN_MAP, AUCTION_STAGE_KEY
from lotflow.sources.feeds_sql import COUNTED_PAGES_CTES, elements_cte

RUN_TS_SQL = "TIMESTAMP '2024-04-01 00:00:00'"
RUN_DATE_SQL = "DATE '2024-04-01'"

NULL_TOKENS_SQL = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
                   "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'n/a', 'nan', 'null'")


def clean_sql(expr: str, delimiter: str) -> str:
    """sanitize_text then null_tokens, in SQL."""
    s = f"replace(regexp_replace({expr}, '\\\\[nr]|[\\n\\r\\\\]', ' ', 'g'), '{delimiter}', '_')"
    return f"CASE WHEN {s} IN ({NULL_TOKENS_SQL}) THEN NULL ELSE {s} END"


def _leaf(obj: str, key: str) -> str:
    prefix = {"v": "vehicleInformation", "s": "saleInformation", "seller": "sellerInformation"}[obj]
    if key == "images":
        urls = f"json_extract_string(e, '$.{prefix}.images[*].largeUrl')"
        return f"coalesce(array_to_string(list_filter({urls}, lambda x: x IS NOT NULL), '||||'), '')"
    if key == "sellerTypes":
        items = f"json_extract_string(e, '$.{prefix}.sellerTypes[*]')"
        return f"coalesce(array_to_string(list_filter({items}, lambda x: x IS NOT NULL), '||||'), '')"
    return f"json_extract_string(e, '$.{prefix}.{key}')"


LANDING_COLUMNS_SQL = ",\n  ".join(f"{clean_sql(_leaf(o, k), '^')} AS {c}" for c, o, k in AUCTION_COLUMN_MAP)

LANDING_CTES = f"""{COUNTED_PAGES_CTES}, {elements_cte("auctions")},
landing AS (
  SELECT page_id, pos, request_date, page_no,
  {LANDING_COLUMNS_SQL}
  FROM elements)
"""

LANDING_AUCTIONS_SQL = f"""
WITH {LANDING_CTES}
SELECT page_id, pos, {", ".join(c for c, _, _ in AUCTION_COLUMN_MAP)} FROM landing
"""

_OTHERS = [c for c, _, _ in AUCTION_COLUMN_MAP if c not in AUCTION_STAGE_KEY]


def parse_timestamp_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    iso = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2}(?::\d{2}(?:\.\d{1,9})?)?)(?:Z|[+-]\d{2}(?::?\d{2})?)?)?$"
    us = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2}):(\d{2})$"
    clock = f"regexp_extract({t}, '{iso}', 2)"
    iso_text = (f"regexp_extract({t}, '{iso}', 1) || ' ' || "
                f"CASE WHEN {clock} = '' THEN '00:00:00' ELSE {clock} END")
    us_text = (f"printf('%s-%02d-%02d %02d:%s:%s', regexp_extract({t}, '{us}', 3), "
               f"CAST(regexp_extract({t}, '{us}', 1) AS INTEGER), CAST(regexp_extract({t}, '{us}', 2) AS INTEGER), "
               f"CAST(regexp_extract({t}, '{us}', 4) AS INTEGER), regexp_extract({t}, '{us}', 5), "
               f"regexp_extract({t}, '{us}', 6))")
    return (f"CASE WHEN regexp_matches({t}, '{iso}') THEN TRY_CAST({iso_text} AS TIMESTAMP) "
            f"WHEN regexp_matches({t}, '{us}') THEN TRY_CAST({us_text} AS TIMESTAMP) END")


def parse_us_date_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    pat = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
    text = (f"printf('%s-%02d-%02d', regexp_extract({t}, '{pat}', 3), "
            f"CAST(regexp_extract({t}, '{pat}', 1) AS INTEGER), CAST(regexp_extract({t}, '{pat}', 2) AS INTEGER))")
    return f"CASE WHEN regexp_matches({t}, '{pat}') THEN TRY_CAST({text} AS DATE) END"


def parse_integer_sql(x: str, kind: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_matches({x}, '^ *[+-]?\\d+ *$') THEN TRY_CAST(trim({x}, ' ') AS {kind}) END"


def parse_boolean_sql(x: str) -> str:
    t = f"lower(trim({x}, ' '))"
    return (f"CASE WHEN {t} IN ('true', 't', 'yes', 'y', 'on', '1') THEN true "
            f"WHEN {t} IN ('false', 'f', 'no', 'n', 'off', '0') THEN false END")


def parse_money_sql(x: str) -> str:
    t = f"trim({x}, ' ')"
    return (f"CASE WHEN regexp_matches({t}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)$') "
            f"THEN CAST(round(TRY_CAST({t} AS DECIMAL(38, 12)), 2) AS DECIMAL(19, 2)) END")


def odometer_sql(mileage: str, unit: str) -> str:
    m = parse_integer_sql(mileage, "BIGINT")
    return (f"CASE WHEN {unit} IS NULL OR trim({unit}, ' ') IN ('mi', 'hr') THEN {m} "
            f"ELSE CAST(round(CAST({m} AS DECIMAL(20, 0)) * 0.621371, 0) AS BIGINT) END")


TYPED_COLUMNS_SQL = f"""
  vin, auction_id, channel AS sale_channel,
  {parse_timestamp_sql("auction_end_date")} AS end_date,
  auction_location AS location,
  {parse_us_date_sql("sale_date")} AS sale_date,
  {parse_timestamp_sql("auction_start_date")} AS start_date,
  {parse_boolean_sql("as_is")} AS as_is,
  {parse_money_sql("buy_now_price")} AS buy_now_price,
  {parse_boolean_sql("certified")} AS certified,
  comments,
  string_split(images, '||||') AS images,
  location_zip, pickup_region,
  pickup_location_state AS pickup_state, pickup_location_zip AS pickup_zip,
  sale_type, {parse_integer_sql("sale_year")} AS sale_year, seller_name,
  seller_types AS seller_type, title_status, vehicle_sale_url AS url,
  {odometer_sql("mileage", "odometer_units")} AS reading,
  engine AS engine_description, exterior_color,
  CASE WHEN trim(frame_damage, ' ') = '1' THEN {RUN_DATE_SQL} END AS frame_damage,
  fuel_type, {parse_boolean_sql("has_air_conditioning")} AS has_air_conditioner,
  interior_type AS int_upholstery, interior_color,
  make_id AS make, model_id AS model,
  {parse_integer_sql("model_year")} AS model_year,
  coalesce(trim(prior_paint, ' ') = '1', false) AS prior_paint,
  CASE WHEN {parse_boolean_sql("salvage")} THEN {RUN_DATE_SQL} END AS salvage_title,
  transmission
"""

_MERGED = ",\n  ".join(
    f"arg_min({c}, (page_no, pos, page_id)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _OTHERS)

STAGED_CTES = f"""{LANDING_CTES},
merged AS (
  SELECT request_date AS batch_date, {", ".join(AUCTION_STAGE_KEY)},
  {_MERGED}
  FROM landing GROUP BY request_date, {", ".join(AUCTION_STAGE_KEY)}),
staged AS (SELECT batch_date, {TYPED_COLUMNS_SQL} FROM merged)
"""

STAGE_AUCTIONS_SQL = f"WITH {STAGED_CTES} SELECT * FROM staged"

AUCTION_TYPED_PROJECTION_SQL = f"""
WITH {LANDING_CTES},
typed AS (SELECT page_id, pos, {TYPED_COLUMNS_SQL} FROM landing)
SELECT page_id, pos, vin, auction_id, sale_channel, end_date, start_date, sale_date, buy_now_price,
       reading, model_year, prior_paint, frame_damage, images
FROM typed
"""

LOAD_ODOMETER_SQL = f"""
WITH {STAGED_CTES},
cands AS (SELECT vin, reading, sale_date AS date_taken, batch_date FROM staged
          WHERE vin IS NOT NULL AND reading IS NOT NULL),
fresh AS (SELECT * FROM cands c WHERE NOT EXISTS (
            SELECT 1 FROM odometer o WHERE upper(o.vin) = upper(c.vin)
              AND o.date_taken IS NOT DISTINCT FROM c.date_taken))
SELECT vin, reading, date_taken FROM fresh
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY upper(vin), date_taken)
"""

_LISTING = ("vin, as_is, auction_id, buy_now_price, certified, comments, end_date, images, location, "
            "location_zip, pickup_region, pickup_state, pickup_zip, sale_channel, sale_date, sale_type, "
            "sale_year, seller_name, seller_type, start_date, title_status, url")


def _sentinel(alias: str) -> str:
    p = f"{alias}." if alias else ""
    return (f"coalesce({p}auction_id, '') AS k_auction_id, coalesce({p}vin, '') AS k_vin, "
            f"coalesce({p}end_date, TIMESTAMP '2020-01-01 00:00:00') AS k_end, "
            f"coalesce({p}start_date, TIMESTAMP '2020-01-01 00:00:00') AS k_start, "
            f"coalesce({p}sale_channel, '') AS k_channel, coalesce({p}location, '') AS k_location")


_KEYS = ["k_auction_id", "k_vin", "k_end", "k_start", "k_channel", "k_location"]

SENTINEL_COALESCE_SQL = f"SELECT {_sentinel('')} FROM auctions"

LOAD_AUCTIONS_SQL = f"""
WITH {STAGED_CTES},
cands AS (SELECT DISTINCT {_LISTING}, batch_date FROM staged),
keyed AS (SELECT *, {_sentinel('')} FROM cands),
published AS (SELECT DISTINCT {_sentinel('')} FROM auctions),
fresh AS (SELECT k.* FROM keyed k ANTI JOIN published p USING ({", ".join(_KEYS)}))
SELECT {_LISTING}, {RUN_TS_SQL} AS created_at FROM fresh
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY {", ".join(_KEYS)})
"""

ANTI_JOIN_NULL_SAFE_SQL = f"""
WITH {STAGED_CTES},
keys AS (SELECT DISTINCT {_sentinel('')} FROM staged),
published AS (SELECT DISTINCT {_sentinel('')} FROM auctions)
SELECT * FROM keys ANTI JOIN published USING ({", ".join(_KEYS)})
"""

NEW_MAKES_CTES = f"""
make_cands AS (SELECT upper(trim(make, ' ')) AS name, min(batch_date) AS first_batch
               FROM staged WHERE make IS NOT NULL GROUP BY upper(trim(make, ' '))),
make_fresh AS (SELECT * FROM make_cands c WHERE NOT EXISTS (
                 SELECT 1 FROM car_make m WHERE upper(trim(m.name, ' ')) = c.name)),
new_makes AS (
  SELECT CAST((SELECT coalesce(max(id_car_make), 0) FROM car_make)
              + row_number() OVER (ORDER BY first_batch, name) AS BIGINT) AS id_car_make,
         name, 1 AS id_car_type, {RUN_TS_SQL} AS date_created, {RUN_TS_SQL} AS date_updated
  FROM make_fresh)
"""

LOAD_AUCTION_MAKES_SQL = f"WITH {STAGED_CTES}, {NEW_MAKES_CTES} SELECT * FROM new_makes"

NEW_MODELS_CTES = f"""
all_makes AS (SELECT id_car_make, name FROM car_make UNION ALL SELECT id_car_make, name FROM new_makes),
make_ids AS (SELECT upper(trim(name, ' ')) AS norm, max(id_car_make) AS id_car_make
             FROM all_makes GROUP BY upper(trim(name, ' '))),
model_cands AS (
  SELECT k.id_car_make, upper(trim(s.model, ' ')) AS name, min(s.batch_date) AS first_batch
  FROM staged s JOIN make_ids k ON upper(trim(s.make, ' ')) = k.norm
  WHERE s.make IS NOT NULL AND s.model IS NOT NULL
  GROUP BY k.id_car_make, upper(trim(s.model, ' '))),
model_fresh AS (SELECT * FROM model_cands c WHERE NOT EXISTS (
                  SELECT 1 FROM car_model m WHERE m.id_car_make = c.id_car_make
                    AND upper(trim(m.name, ' ')) = c.name)),
new_models AS (
  SELECT CAST((SELECT coalesce(max(id_car_model), 0) FROM car_model)
              + row_number() OVER (ORDER BY first_batch, id_car_make, name) AS BIGINT) AS id_car_model,
         id_car_make, name, 1 AS id_car_type, {RUN_TS_SQL} AS date_created, {RUN_TS_SQL} AS date_updated
  FROM model_fresh)
"""

LOAD_AUCTION_MODELS_SQL = f"WITH {STAGED_CTES}, {NEW_MAKES_CTES}, {NEW_MODELS_CTES} SELECT * FROM new_models"

LOAD_AUCTION_VEHICLES_SQL = f"""
WITH {STAGED_CTES}, {NEW_MAKES_CTES}, {NEW_MODELS_CTES},
all_models AS (SELECT id_car_model, id_car_make, name FROM car_model
               UNION ALL SELECT id_car_model, id_car_make, name FROM new_models),
dim AS (SELECT md.id_car_model, md.id_car_make, mk.name AS make, md.name AS model
        FROM all_models md JOIN all_makes mk USING (id_car_make)),
model_ids AS (SELECT upper(trim(make, ' ')) AS make_norm, upper(trim(model, ' ')) AS model_norm,
                     arg_max(id_car_model, (id_car_model, id_car_make)) AS model_id,
                     arg_max(id_car_make, (id_car_model, id_car_make)) AS make_id
              FROM dim GROUP BY 1, 2),
cands AS (SELECT s.*, i.model_id, i.make_id FROM staged s
          JOIN model_ids i ON upper(trim(s.make, ' ')) = i.make_norm AND upper(trim(s.model, ' ')) = i.model_norm
          WHERE s.vin IS NOT NULL),
fresh AS (SELECT * FROM cands c WHERE NOT EXISTS (SELECT 1 FROM vehicles v WHERE upper(v.vin) = upper(c.vin))),
first AS (SELECT * FROM fresh QUALIFY batch_date = min(batch_date) OVER (PARTITION BY upper(vin)))
SELECT vin, max(engine_description) AS engine_description, max(exterior_color) AS exterior_color,
       max(frame_damage) AS frame_damage, max(fuel_type) AS fuel_type,
       bool_or(has_air_conditioner) AS has_air_conditioner, max(int_upholstery) AS int_upholstery,
       max(interior_color) AS interior_color, max(model_id) AS model_id, max(make_id) AS make_id,
       max(model_year) AS model_year, bool_or(prior_paint) AS prior_paint,
       max(salvage_title) AS salvage_title, max(transmission) AS transmission,
       {RUN_TS_SQL} AS date_updated, {RUN_TS_SQL} AS date_created
FROM first GROUP BY vin
"""


def _distinct_texts(cols: list[str], source: str = "landing_raw") -> str:
    return " UNION ".join(f"SELECT DISTINCT {c} AS raw FROM {source} WHERE {c} IS NOT NULL" for c in cols)


_RAW_COLUMNS_SQL = ",\n  ".join(f"{_leaf(o, k)} AS {c}" for c, o, k in AUCTION_COLUMN_MAP)

RAW_CTES = f"""{COUNTED_PAGES_CTES}, {elements_cte("auctions")},
landing_raw AS (SELECT page_id, pos, {_RAW_COLUMNS_SQL} FROM elements)
"""

PARSE_US_DATE_SQL = f"""
WITH {RAW_CTES}, t AS ({_distinct_texts(["sale_date"])})
SELECT raw, {parse_us_date_sql("raw")} AS sale_date, {parse_us_date_sql("raw")} IS NOT NULL AS ok FROM t
"""

PARSE_TIMESTAMP_SQL = f"""
WITH {RAW_CTES}, t AS ({_distinct_texts(["auction_start_date", "auction_end_date"])})
SELECT raw, {parse_timestamp_sql("raw")} AS ts FROM t
"""

PARSE_BOOLEAN_SQL = f"""
WITH {RAW_CTES}, t AS ({_distinct_texts(["as_is", "certified", "has_air_conditioning", "salvage"])})
SELECT raw, {parse_boolean_sql("raw")} AS value FROM t
"""

PARSE_MONEY_SQL = f"""
WITH {RAW_CTES}, t AS ({_distinct_texts(["buy_now_price"])})
SELECT raw, {parse_money_sql("raw")} AS amount FROM t
"""

NORMALIZE_NAME_SQL = f"""
WITH {RAW_CTES}, t AS ({_distinct_texts(["make_id"])})
SELECT raw, upper(trim(raw, ' ')) AS name FROM t
"""

SANITIZE_TEXT_SQL = f"""
WITH {RAW_CTES}
SELECT page_id, pos, replace(regexp_replace(comments, '\\\\[nr]|[\\n\\r\\\\]', ' ', 'g'), '^', '_') AS clean
FROM landing_raw
"""

ODOMETER_MILES_SQL = f"""
WITH {LANDING_CTES}, pairs AS (SELECT DISTINCT mileage, odometer_units FROM landing)
SELECT mileage, odometer_units, {odometer_sql("mileage", "odometer_units")} AS reading FROM pairs
"""

FLAG_TO_DATE_SQL = f"""
WITH {LANDING_CTES}
SELECT page_id, pos, CASE WHEN trim(frame_damage, ' ') = '1' THEN {RUN_DATE_SQL} END AS frame_damage,
       CASE WHEN {parse_boolean_sql("salvage")} THEN {RUN_DATE_SQL} END AS salvage_title
FROM landing
"""

FLAG_TO_BOOLEAN_SQL = f"""
WITH {LANDING_CTES}
SELECT page_id, pos, coalesce(trim(prior_paint, ' ') = '1', false) AS prior_paint FROM landing
"""

UNPACK_LIST_SQL = f"""
WITH {LANDING_CTES}
SELECT page_id, pos, string_split(images, '||||') AS image_list FROM landing
"""

DEDUP_KEEP_FIRST_SQL = f"""
WITH {LANDING_CTES}
SELECT page_id, pos, auction_id, auction_start_date, auction_end_date, vin, channel FROM landing
QUALIFY row_number() OVER (PARTITION BY auction_id, auction_start_date, auction_end_date, vin, channel
                           ORDER BY request_date, page_no, pos, page_id) = 1
"""

UNION_BY_NAME_SQL = f"""
WITH {LANDING_CTES}
SELECT 'archive' AS origin, nullif(auction_id, 'nan') AS auction_id, nullif(vin, 'nan') AS vin,
       nullif(auction_start_date, 'nan') AS auction_start_date, nullif(auction_end_date, 'nan') AS auction_end_date,
       nullif(channel, 'nan') AS channel, nullif(make_id, 'nan') AS make_id, nullif(mileage, 'nan') AS mileage
FROM auction_archive
UNION ALL
SELECT 'batch', auction_id, vin, auction_start_date, auction_end_date, channel, make_id, mileage FROM landing
"""

ARCHIVE_SCAN_SQL = "SELECT * FROM auction_archive"

DISTINCT_ROWS_SQL = f"""
WITH {STAGED_CTES}
SELECT DISTINCT upper(trim(make, ' ')) AS make, upper(trim(model, ' ')) AS model FROM staged WHERE make IS NOT NULL
"""

MAX_SURVIVORSHIP_SQL = f"""
WITH {STAGED_CTES}
SELECT vin, max(engine_description) AS engine_description, max(exterior_color) AS exterior_color,
       max(fuel_type) AS fuel_type, max(int_upholstery) AS int_upholstery, max(interior_color) AS interior_color,
       max(transmission) AS transmission, max(model_year) AS model_year, max(frame_damage) AS frame_damage,
       max(salvage_title) AS salvage_title
FROM staged WHERE vin IS NOT NULL GROUP BY vin
"""

ANY_TRUE_SQL = f"""
WITH {STAGED_CTES}
SELECT vin, bool_or(has_air_conditioner) AS has_air_conditioner, bool_or(prior_paint) AS prior_paint
FROM staged WHERE vin IS NOT NULL GROUP BY vin
"""

REQUIRE_NOT_NULL_SQL = f"""
WITH {STAGED_CTES}
SELECT vin, reading, sale_date FROM staged WHERE vin IS NOT NULL AND reading IS NOT NULL
"""

MAKE_LOOKUP_SQL = f"""
WITH {STAGED_CTES},
ids AS (SELECT upper(trim(name, ' ')) AS norm, max(id_car_make) AS id_car_make FROM car_make GROUP BY 1)
SELECT DISTINCT s.make, i.id_car_make FROM staged s JOIN ids i ON upper(trim(s.make, ' ')) = i.norm
"""

ASSIGN_SURROGATE_KEYS_SQL = f"WITH {STAGED_CTES}, {NEW_MAKES_CTES} SELECT name, id_car_make FROM new_makes"

ANTI_JOIN_NORMALIZED_SQL = f"""
WITH {STAGED_CTES}
SELECT DISTINCT vin FROM staged s
WHERE vin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM vehicles v WHERE upper(v.vin) = upper(s.vin))
"""

AUCTION_FLATTEN_SQL = f"""
WITH {RAW_CTES}
SELECT page_id, pos, {", ".join(c for c, _, _ in AUCTION_COLUMN_MAP)} FROM landing_raw
"""

_CHECKS = [
    ("sale_date", parse_us_date_sql), ("auction_end_date", parse_timestamp_sql),
    ("auction_start_date", parse_timestamp_sql), ("as_is", parse_boolean_sql), ("certified", parse_boolean_sql),
    ("has_air_conditioning", parse_boolean_sql), ("salvage", parse_boolean_sql), ("buy_now_price", parse_money_sql),
    ("sale_year", parse_integer_sql), ("model_year", parse_integer_sql),
    ("mileage", lambda c: parse_integer_sql(c, "BIGINT")),
]

_REPORT_NUMBERS = {"vehicleYear": "vehicleInfo", "detailViews": "contactSummary", "searchViews": "contactSummary"}

LANDING_CAST_REJECTS_SQL = f"""
WITH {LANDING_CTES}, {elements_cte("vin_stats", "stat_elements")}, {elements_cte("vehicle_report", "report_elements")},
report AS (
  SELECT page_id, pos, {", ".join(clean_sql(f"json_extract_string(e, '$.{o}.{c}')", ",") + f" AS {c}" for c, o in _REPORT_NUMBERS.items())}
  FROM report_elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'),
stats AS (
  SELECT page_id, pos, {clean_sql("json_extract_string(e, '$.vdps')", ",")} AS vdps,
         {clean_sql("json_extract_string(e, '$.srps')", ",")} AS srps
  FROM stat_elements)
""" + "\nUNION ALL\n".join(
    [f"SELECT 'auctions' AS feed, page_id, pos, '{c}' AS column_name, {c} AS value FROM landing "
     f"WHERE {c} IS NOT NULL AND ({reader(c)}) IS NULL" for c, reader in _CHECKS]
    + [f"SELECT 'vin_stats', page_id, pos, '{c}', {c} FROM stats WHERE {c} IS NOT NULL AND ({parse_integer_sql(c)}) IS NULL"
       for c in ("vdps", "srps")]
    + [f"SELECT 'vehicle_report', page_id, pos, '{c}', {c} FROM report WHERE {c} IS NOT NULL AND ({parse_integer_sql(c)}) IS NULL"
       for c in _REPORT_NUMBERS])

MAKE_MODEL_CATALOG_REFRESH_SQL = f"""
WITH {STAGED_CTES}, {elements_cte("vehicle_report", "report_elements")},
named AS (
  SELECT make, model, batch_date AS day FROM staged
  UNION ALL
  SELECT {clean_sql("json_extract_string(e, '$.vehicleInfo.vehicleMake')", ",")},
         {clean_sql("json_extract_string(e, '$.vehicleInfo.vehicleModel')", ",")}, request_date
  FROM report_elements WHERE json_type(e, '$.vehicleInfo') = 'OBJECT'),
make_cands AS (SELECT upper(trim(make, ' ')) AS name, min(day) AS first_day
               FROM named WHERE make IS NOT NULL GROUP BY 1),
make_fresh AS (SELECT * FROM make_cands c WHERE NOT EXISTS (
                 SELECT 1 FROM car_make m WHERE upper(trim(m.name, ' ')) = c.name)),
new_makes AS (
  SELECT CAST((SELECT coalesce(max(id_car_make), 0) FROM car_make)
              + row_number() OVER (ORDER BY first_day, name) AS BIGINT) AS id_car_make, name
  FROM make_fresh),
all_makes AS (SELECT id_car_make, name FROM car_make UNION ALL SELECT id_car_make, name FROM new_makes),
make_ids AS (SELECT upper(trim(name, ' ')) AS norm, max(id_car_make) AS id_car_make FROM all_makes GROUP BY 1),
model_cands AS (
  SELECT k.id_car_make, upper(trim(n.model, ' ')) AS name, min(n.day) AS first_day
  FROM named n JOIN make_ids k ON upper(trim(n.make, ' ')) = k.norm
  WHERE n.make IS NOT NULL AND n.model IS NOT NULL GROUP BY 1, 2),
model_fresh AS (SELECT * FROM model_cands c WHERE NOT EXISTS (
                  SELECT 1 FROM car_model m WHERE m.id_car_make = c.id_car_make
                    AND upper(trim(m.name, ' ')) = c.name)),
new_models AS (
  SELECT CAST((SELECT coalesce(max(id_car_model), 0) FROM car_model)
              + row_number() OVER (ORDER BY first_day, id_car_make, name) AS BIGINT) AS id_car_model,
         id_car_make, name
  FROM model_fresh)
SELECT 'make' AS kind, id_car_make AS id, id_car_make, name FROM new_makes
UNION ALL
SELECT 'model', id_car_model, id_car_make, name FROM new_models
"""
