"""The jobs' results stated as SQL (DuckDB dialect) over the input tables.

Each constant is named for what it computes and reads the input tables as
views of the same names. The test suite runs these statements with DuckDB
and compares them with the Spark jobs. The statements are built from a few
shared expression templates (trimming, the price rule, cleaning).
"""


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _blank(x: str) -> str:
    t = _trim(x)
    return f"(CASE WHEN {t} = '' OR lower({t}) = 'n/a' THEN NULL ELSE {t} END)"


def _fold(x: str) -> str:
    return f"translate({x}, 'ΑΒΕΗΙΚΜΝΟΡΤΥΧο', 'ABEHIKMNOPTYXo')"


def _city(x: str, spellings: dict) -> str:
    b = _blank(x)
    whens = " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in spellings.items())
    return f"(CASE lower({b}) {whens} ELSE {b} END)"


def _price(x: str) -> str:
    s = f"regexp_replace({x}, '[^0-9,.]', '', 'g')"
    return (
        f"TRY_CAST((CASE WHEN {s} = '' THEN NULL "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,3}}(\\.[0-9]{{3}})+') THEN replace({s}, '.', '') "
        f"WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') > 0 AND strpos({s}, ',') < strpos({s}, '.') THEN replace({s}, ',', '') "
        f"WHEN strpos({s}, ',') > 0 AND strpos({s}, '.') > 0 THEN replace(replace({s}, '.', ''), ',', '.') "
        f"WHEN regexp_full_match({s}, '[0-9]{{1,3}}(,[0-9]{{3}})+') THEN replace({s}, ',', '') "
        f"WHEN strpos({s}, ',') > 0 THEN replace({s}, ',', '.') ELSE {s} END) AS DOUBLE)"
    )


SITE_CITIES = {"nicosia": "Nicosia", "limassol": "Limassol", "larnaca": "Larnaca", "larnaka": "Larnaca",
               "paphos": "Paphos", "famagusta": "Famagusta"}
PORTAL_TOWNS = {"lefkosia": "Nicosia", "nicosia": "Nicosia", "lemesos": "Limassol", "limassol": "Limassol",
                "larnaca": "Larnaca", "larnaka": "Larnaca", "pafos": "Paphos", "paphos": "Paphos",
                "ammochostos": "Famagusta", "famagusta": "Famagusta"}

_INC = _fold(_blank("included"))
_CLEAN_SELECT = f"""
SELECT record_id, source, external_id, scraped_date, ingested_at,
       CASE WHEN price > 0 THEN price END AS price,
       {_city('city', SITE_CITIES)} AS city,
       {_blank('district')} AS district, {_blank('area')} AS area,
       {_fold(_blank('property_type'))} AS property_type,
       bedrooms, bathrooms, property_area_sqm,
       {_fold(_blank('parking'))} AS parking, {_fold(_blank('condition'))} AS condition,
       {_fold(_blank('furnishing'))} AS furnishing, {_fold(_blank('energy_efficiency'))} AS energy_efficiency,
       {_price('price_per_sqm')} AS unit_price,
       CASE WHEN {_INC} IS NULL THEN NULL
            ELSE list_sort(list_filter(list_transform(string_split({_INC}, ','), lambda x: {_trim('x')}), lambda x: x <> ''))
       END AS amenities,
       CASE lower({_fold(_blank('online_viewing'))}) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_online_viewing
FROM (SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1)
"""

_CURRENT_CTE = f"""
clean AS ({_CLEAN_SELECT}),
agg AS (SELECT source, external_id, min(scraped_date) AS first_seen, max(scraped_date) AS last_seen,
               count(*) AS n_seen FROM clean GROUP BY ALL),
latest AS (SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY source, external_id
           ORDER BY scraped_date DESC, record_id DESC) = 1),
cur AS (SELECT a.source, a.external_id, a.first_seen, a.last_seen, a.n_seen, l.price, l.city, l.property_type,
               l.bedrooms, l.property_area_sqm, l.unit_price, l.district, l.amenities
        FROM agg a JOIN latest l USING (source, external_id))
"""

CLEAN_LISTINGS = f"""
SELECT record_id, source, external_id, scraped_date, price, city, district, area, property_type, bedrooms,
       bathrooms, property_area_sqm, parking, condition, furnishing, energy_efficiency, unit_price, amenities,
       has_online_viewing
FROM ({_CLEAN_SELECT})
"""

CURRENT_LISTINGS = f"""
WITH {_CURRENT_CTE}
SELECT source, external_id, first_seen, last_seen, n_seen, price, city, property_type, bedrooms,
       property_area_sqm, unit_price FROM cur
"""

PRICE_SUMMARY = """
SELECT count(*) AS n_rows, count(price) AS n_priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS mean_price
FROM listing_records
"""

CITY_COUNTS = """
SELECT city, count(*) AS n, CAST(row_number() OVER (ORDER BY count(*) DESC, city) AS INTEGER) AS rank
FROM listing_records WHERE city IS NOT NULL GROUP BY city
"""

TYPE_COUNTS = """
SELECT property_type, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, property_type) AS INTEGER) AS rank
FROM listing_records WHERE property_type IS NOT NULL GROUP BY property_type
"""

PREVIEW_LISTINGS = """
SELECT CAST(row_number() OVER (ORDER BY ingested_at, record_id) AS INTEGER) AS position, record_id, ingested_at,
       source, external_id, title, price, city
FROM listing_records ORDER BY ingested_at, record_id LIMIT 10
"""

MARKET_OVERVIEW = """
SELECT 'all' AS level, NULL AS city, NULL AS property_type, count(*) AS n, count(price) AS n_priced,
       min(price) AS min_price, max(price) AS max_price, avg(price) AS mean_price FROM listing_records
UNION ALL
SELECT 'city', city, NULL, count(*), count(price), min(price), max(price), avg(price)
FROM listing_records WHERE city IS NOT NULL GROUP BY city
UNION ALL
SELECT 'type', NULL, property_type, count(*), count(price), min(price), max(price), avg(price)
FROM listing_records WHERE property_type IS NOT NULL GROUP BY property_type
"""

DUPLICATE_DELIVERIES = """
SELECT record_id, count(*) AS copies, list_sort(list_distinct(list(batch_id))) AS batches,
       min(ingested_at) AS first_ingested_at
FROM listing_records GROUP BY record_id HAVING count(*) > 1
"""

TEXT_ATTRIBUTES = """
SELECT record_id, title,
  TRY_CAST(nullif(regexp_extract(title, '([0-9]+)[\\s\\p{Z}]*bed', 1, 'i'), '') AS INTEGER) AS bedrooms,
  TRY_CAST(nullif(regexp_extract(title, '([0-9]+)[\\s\\p{Z}]*bath', 1, 'i'), '') AS INTEGER) AS bathrooms,
  TRY_CAST(nullif(regexp_extract(title, '([0-9]+)[\\s\\p{Z}]*m²', 1), '') AS INTEGER) AS size_sqm
FROM listing_records
"""

LATE_ARRIVALS = """
WITH d AS (SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1),
o AS (SELECT *, (epoch_us(ingested_at) - epoch_us(scraped_date)) / 3600000000.0 AS lag_h,
             max(scraped_date) OVER (ORDER BY ingested_at, record_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM d)
SELECT CAST(ingested_at AS DATE) AS day, count(*) AS n, count(*) FILTER (WHERE lag_h > 24) AS n_late,
       max(lag_h) AS max_lag_hours, count(*) FILTER (WHERE scraped_date < prior) AS n_out_of_order
FROM o GROUP BY 1
"""

PRICE_HISTORY = f"""
WITH clean AS ({_CLEAN_SELECT}),
p AS (SELECT source, external_id, record_id, scraped_date, price,
             lag(price) OVER (PARTITION BY source, external_id ORDER BY scraped_date, record_id) AS prev
      FROM clean WHERE price IS NOT NULL)
SELECT source, external_id, record_id, scraped_date AS changed_at, prev AS old_price, price AS new_price,
       price - prev AS change
FROM p WHERE prev IS NOT NULL AND prev <> price
"""

DAYS_ON_MARKET = f"""
WITH {_CURRENT_CTE}
SELECT city, property_type, count(*) AS n,
       avg(floor((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000)) AS mean_days,
       CAST(max(floor((epoch_us(last_seen) - epoch_us(first_seen)) / 86400000000)) AS INTEGER) AS max_days,
       count(*) FILTER (WHERE n_seen = 1) AS n_single
FROM cur GROUP BY ALL
"""

STALE_LISTINGS = f"""
WITH {_CURRENT_CTE},
m AS (SELECT max(scraped_date) AS as_of FROM listing_records)
SELECT source, external_id, last_seen,
       CAST(floor((epoch_us(as_of) - epoch_us(last_seen)) / 86400000000) AS INTEGER) AS days_unseen, price
FROM cur, m WHERE last_seen < as_of - INTERVAL 30 DAY
"""

NEW_LISTINGS_PER_MONTH = f"""
WITH {_CURRENT_CTE},
e AS (SELECT city, CAST(date_trunc('month', first_seen) AS DATE) AS period, 1 AS n_new, 0 AS n_last FROM cur
      UNION ALL
      SELECT city, CAST(date_trunc('month', last_seen) AS DATE), 0, 1 FROM cur)
SELECT city, period, CAST(sum(n_new) AS BIGINT) AS n_new, CAST(sum(n_last) AS BIGINT) AS n_last FROM e GROUP BY ALL
"""

TOP_PRICE_DROPS = f"""
WITH {_CURRENT_CTE},
ends AS (SELECT source, external_id,
                first(price ORDER BY scraped_date, record_id) AS first_price,
                last(price ORDER BY scraped_date, record_id) AS last_price
         FROM clean WHERE price IS NOT NULL GROUP BY ALL),
d AS (SELECT e.source, e.external_id, c.city, e.first_price, e.last_price,
             (e.first_price - e.last_price) / e.first_price AS drop_pct
      FROM ends e JOIN cur c USING (source, external_id)
      WHERE c.city IS NOT NULL AND (e.first_price - e.last_price) / e.first_price > 0)
SELECT city, CAST(rank AS INTEGER) AS rank, source, external_id, first_price, last_price, drop_pct FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY drop_pct DESC, source, external_id) AS rank FROM d)
WHERE rank <= 20
"""

PRICE_TRENDS = f"""
WITH clean AS ({_CLEAN_SELECT}),
g AS (SELECT city, CAST(date_trunc('month', scraped_date) AS DATE) AS period, count(*) AS n,
             quantile_cont(unit_price, 0.5) AS median_unit_price
      FROM clean WHERE city IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL),
p AS (SELECT *, lag(median_unit_price) OVER (PARTITION BY city ORDER BY period) AS prev_median FROM g)
SELECT city, period, n, median_unit_price, prev_median,
       CASE WHEN prev_median IS NOT NULL AND prev_median <> 0
            THEN (median_unit_price - prev_median) / prev_median END AS pct_change
FROM p
"""

MARKET_PROFILE = f"""
WITH {_CURRENT_CTE},
p AS (SELECT * FROM cur WHERE price IS NOT NULL)
SELECT 'city_type_bedrooms' AS level, city, property_type, bedrooms, count(*) AS n,
       quantile_cont(price, 0.25) AS p25, quantile_cont(price, 0.5) AS p50, quantile_cont(price, 0.75) AS p75,
       avg(property_area_sqm) AS mean_size FROM p GROUP BY city, property_type, bedrooms
UNION ALL
SELECT 'city_type', city, property_type, NULL, count(*), quantile_cont(price, 0.25), quantile_cont(price, 0.5),
       quantile_cont(price, 0.75), avg(property_area_sqm) FROM p GROUP BY city, property_type
UNION ALL
SELECT 'city', city, NULL, NULL, count(*), quantile_cont(price, 0.25), quantile_cont(price, 0.5),
       quantile_cont(price, 0.75), avg(property_area_sqm) FROM p GROUP BY city
UNION ALL
SELECT 'all', NULL, NULL, NULL, count(*), quantile_cont(price, 0.25), quantile_cont(price, 0.5),
       quantile_cont(price, 0.75), avg(property_area_sqm) FROM p
"""

DISTRICT_UNIT_PRICES = f"""
WITH {_CURRENT_CTE}
SELECT city, district, count(*) AS n, quantile_cont(unit_price, 0.5) AS median_unit_price,
       min(unit_price) AS min_unit_price, max(unit_price) AS max_unit_price
FROM cur WHERE city IS NOT NULL AND district IS NOT NULL AND unit_price IS NOT NULL GROUP BY ALL
"""

AMENITY_COUNTS = f"""
WITH {_CURRENT_CTE},
den AS (SELECT city, count(*) AS d FROM cur WHERE city IS NOT NULL AND amenities IS NOT NULL GROUP BY city),
x AS (SELECT city, unnest(list_distinct(amenities)) AS amenity FROM cur WHERE city IS NOT NULL)
SELECT x.city, amenity, count(*) AS n_listings, count(*) / any_value(den.d) AS share
FROM x JOIN den USING (city) GROUP BY x.city, amenity
"""

PRICE_CHANGE_SUMMARY = f"""
WITH {_CURRENT_CTE},
p AS (SELECT source, external_id, scraped_date, price,
             lag(price) OVER (PARTITION BY source, external_id ORDER BY scraped_date, record_id) AS prev
      FROM clean WHERE price IS NOT NULL),
h AS (SELECT source, external_id, scraped_date AS changed_at, prev AS old_price, price - prev AS change
      FROM p WHERE prev IS NOT NULL AND prev <> price)
SELECT c.city, CAST(date_trunc('month', changed_at) AS DATE) AS period,
       count(*) FILTER (WHERE change < 0) AS n_drops, count(*) FILTER (WHERE change > 0) AS n_rises,
       avg(CASE WHEN old_price > 0 THEN change / old_price END) AS mean_change_pct
FROM h LEFT JOIN cur c USING (source, external_id) GROUP BY ALL
"""

BASELINE_FAIR_VALUE = f"""
WITH {_CURRENT_CTE},
t AS (SELECT * FROM cur WHERE city IS NOT NULL AND property_type IS NOT NULL),
m AS (SELECT city, property_type, quantile_cont(unit_price, 0.5) AS group_median FROM t
      WHERE unit_price IS NOT NULL GROUP BY ALL)
SELECT t.source, t.external_id, t.city, t.property_type, t.property_area_sqm, t.price, m.group_median,
       m.group_median * t.property_area_sqm AS predicted_price
FROM t LEFT JOIN m USING (city, property_type) WHERE t.property_area_sqm > 0
"""

VALUE_SCORES = f"""
WITH b AS ({BASELINE_FAIR_VALUE}),
s AS (SELECT source, external_id, price, predicted_price,
             CASE WHEN price > 0 AND predicted_price IS NOT NULL THEN predicted_price / price END AS value_score
      FROM b)
SELECT *, CASE WHEN value_score > 1.1 THEN 'undervalued' WHEN value_score < 0.9 THEN 'overvalued'
               WHEN value_score IS NOT NULL THEN 'fair' END AS value_band
FROM s
"""

BEST_VALUE = f"""
WITH {_CURRENT_CTE},
v AS ({VALUE_SCORES}),
l AS (SELECT v.source, v.external_id, v.price, v.value_score, c.city, c.bedrooms,
             lower({_trim('c.property_type')}) AS t
      FROM v JOIN cur c USING (source, external_id) WHERE v.value_score IS NOT NULL AND c.city IS NOT NULL),
s AS (SELECT search_id, {_city('city', SITE_CITIES)} AS scity, max_price, min_bedrooms,
             lower({_trim('property_type')}) AS stype FROM saved_searches),
m AS (SELECT s.search_id, l.* FROM s JOIN l ON (s.scity IS NULL OR s.scity = l.city)
      AND (s.max_price IS NULL OR l.price <= s.max_price)
      AND (s.min_bedrooms IS NULL OR l.bedrooms >= s.min_bedrooms)
      AND (s.stype IS NULL OR l.t = s.stype))
SELECT search_id, CAST(rank AS INTEGER) AS rank, source, external_id, price, value_score FROM (
  SELECT *, row_number() OVER (PARTITION BY search_id ORDER BY value_score DESC, price, source, external_id) AS rank
  FROM m) WHERE rank <= 10
"""

STREAM_NEW_LISTINGS_HOURLY = f"""
WITH d AS (SELECT record_id, ingested_at, scraped_date, source, external_id, {_city('city', SITE_CITIES)} AS city
           FROM listing_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) = 1),
c AS (SELECT * FROM d WHERE city IS NOT NULL),
o AS (SELECT *, date_trunc('hour', scraped_date) AS window_start,
             max(scraped_date) OVER (ORDER BY ingested_at, record_id
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM c)
SELECT city, window_start, count(*) AS n_records, count(DISTINCT (source, external_id)) AS n_listings
FROM o WHERE prior IS NULL OR NOT (window_start + INTERVAL 1 HOUR <= prior - INTERVAL 2 HOUR)
GROUP BY ALL
"""

_DISTINCT_RECORDS = "(SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY ingested_at) = 1)"

STREAM_DEDUP_RECORDS = f"""
SELECT record_id, batch_id, ingested_at, source, external_id, price, scraped_date FROM {_DISTINCT_RECORDS}
"""

STREAM_LATE_RECORDS = f"""
SELECT record_id, source, external_id, scraped_date, ingested_at,
       (epoch_us(ingested_at) - epoch_us(scraped_date)) / 3600000000.0 AS lag_hours
FROM {_DISTINCT_RECORDS}
WHERE (epoch_us(ingested_at) - epoch_us(scraped_date)) / 3600000000.0 > 24
"""

# A record changes a listing's state only when it is newer than every earlier
# priced record of the listing (in arrival order); a drop is such a record
# priced below the previous state-changing record.
PRICE_DROP_ALERTS = f"""
WITH p AS (SELECT * FROM {_DISTINCT_RECORDS} WHERE price IS NOT NULL),
m AS (SELECT *, max(scraped_date) OVER (PARTITION BY source, external_id ORDER BY ingested_at, record_id
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM p),
a AS (SELECT *, lag(price) OVER (PARTITION BY source, external_id ORDER BY ingested_at, record_id) AS prev_price
      FROM m WHERE prior_max IS NULL OR scraped_date > prior_max)
SELECT source, external_id, scraped_date, prev_price AS old_price, price AS new_price, prev_price - price AS "drop"
FROM a WHERE prev_price IS NOT NULL AND price < prev_price
"""

STREAM_SAVED_SEARCH_ALERTS = f"""
WITH clean AS ({_CLEAN_SELECT}),
s AS (SELECT search_id, created_at, {_city('city', SITE_CITIES)} AS scity, max_price, min_bedrooms,
             lower({_trim('property_type')}) AS stype FROM saved_searches),
m AS (SELECT s.search_id, c.* FROM s JOIN clean c ON (s.scity IS NULL OR s.scity = c.city)
      AND (s.max_price IS NULL OR c.price <= s.max_price)
      AND (s.min_bedrooms IS NULL OR c.bedrooms >= s.min_bedrooms)
      AND (s.stype IS NULL OR lower({_trim('c.property_type')}) = s.stype)
      AND c.scraped_date >= s.created_at)
SELECT search_id, source, external_id, record_id, price FROM m
QUALIFY row_number() OVER (PARTITION BY search_id, source, external_id ORDER BY ingested_at, record_id) = 1
"""

SELECT_INDEX_PAGES = """
WITH r AS (SELECT DISTINCT ON (run_id, request_no) * FROM crawl_requests),
b AS (SELECT r.run_id, r.request_no, coalesce(r.max_pages, 999) AS lim,
             'https://listings.example/real-estate-for-sale/' ||
             CASE WHEN r.city IS NULL OR r.city = '' THEN '' ELSE coalesce(s.slug, lower(r.city)) || '/' END AS base
      FROM r LEFT JOIN city_slugs s ON s.city = lower(r.city)),
p AS (SELECT run_id, request_no, CAST(n AS INTEGER) AS page_no,
             CASE WHEN n = 1 THEN base ELSE base || '?page=' || CAST(n AS VARCHAR) END AS url
      FROM b, range(1, lim + 1) t(n) WHERE lim >= 1),
c AS (SELECT run_id, url, arg_max(capture_id, (ok, fetched_at, capture_id)) AS capture_id,
             arg_max(fetched_at, (ok, fetched_at, capture_id)) AS fetched_at,
             arg_max(ok, (ok, fetched_at, capture_id)) AS ok
      FROM page_captures WHERE kind = 'index' GROUP BY ALL)
SELECT p.run_id, p.request_no, p.page_no, p.url, c.capture_id, c.fetched_at, c.ok FROM p JOIN c USING (run_id, url)
"""


def _h(tag: str) -> str:
    return f"CAST('0x' || substr(md5('42|{tag}|' || CAST(k AS VARCHAR)), 1, 8) AS BIGINT)"


def _pick(tag: str, options) -> str:
    acc, whens = 0, []
    for value, weight in options:
        acc += weight
        whens.append(f"WHEN {_h(tag)} % 100 < {acc} THEN {value}")
    return "CASE " + " ".join(whens) + " END"


_TYPES = [("'Apartment'", 40, 10, 1, 3, 50, 30, -15, 24), ("'Semi-detached'", 25, 13, 2, 4, 100, 40, -25, 39),
          ("'Detached house'", 20, 15, 3, 5, 100, 40, -25, 39), ("'Villa'", 10, 20, 3, 5, 100, 40, -25, 39),
          ("'Penthouse'", 5, 18, 2, 4, 80, 40, -20, 29)]
_CITIES = [("'Nicosia'", 35, 10), ("'Limassol'", 30, 14), ("'Larnaca'", 15, 9), ("'Paphos'", 15, 12),
           ("'Famagusta'", 5, 8)]

GENERATE_SYNTHETIC_LISTINGS = f"""
WITH keys AS (SELECT DISTINCT record_id AS k FROM listing_records),
a AS (SELECT k, {_pick('city', [(c, w) for c, w, _ in _CITIES])} AS city,
             {_pick('city', [(str(f), w) for _, w, f in _CITIES])} AS cf,
             {_pick('type', [(t[0], t[1]) for t in _TYPES])} AS property_type,
             {_pick('type', [(str(t[2]), t[1]) for t in _TYPES])} AS tf,
             {_pick('type', [(f"{t[3]} + {_h('bed')} % {t[4] - t[3] + 1}", t[1]) for t in _TYPES])} AS bedrooms,
             {_pick('type', [(f"{t[5]}", t[1]) for t in _TYPES])} AS size_base,
             {_pick('type', [(f"{t[6]}", t[1]) for t in _TYPES])} AS size_per_bed,
             {_pick('type', [(f"{t[7]} + {_h('size')} % {t[8] - t[7] + 1}", t[1]) for t in _TYPES])} AS size_noise,
             8500 + {_h('noise')} % 3000 AS noise, {_h('days')} % 7 AS days
      FROM keys),
b AS (SELECT *, CAST(size_base + size_per_bed * bedrooms + size_noise AS INTEGER) AS property_area_sqm FROM a)
SELECT k, 'mock_data' AS source, 'MOCK' || CAST(10000 + k AS VARCHAR) AS external_id, city, property_type,
       CAST(bedrooms AS INTEGER) AS bedrooms, property_area_sqm,
       CAST(round_even(CAST((1800 * cf * tf * noise * property_area_sqm) // 1000000 AS DOUBLE), -3) AS DOUBLE) AS price,
       TIMESTAMP '2026-03-02 00:00:00' - to_days(CAST(days AS INTEGER)) AS scraped_date
FROM b
"""

UNIT_PRICE_OUTLIERS = f"""
WITH {_CURRENT_CTE},
r AS (SELECT * FROM cur WHERE city IS NOT NULL AND district IS NOT NULL AND unit_price IS NOT NULL),
m AS (SELECT city, district, quantile_cont(unit_price, 0.5) AS median_unit_price FROM r GROUP BY ALL),
d AS (SELECT r.*, m.median_unit_price, abs(r.unit_price - m.median_unit_price) AS absdev
      FROM r JOIN m USING (city, district)),
a AS (SELECT city, district, quantile_cont(absdev, 0.5) AS mad FROM d GROUP BY ALL),
z AS (SELECT d.*, a.mad, CASE WHEN a.mad > 0 THEN (d.unit_price - d.median_unit_price) / (1.4826 * a.mad) END
             AS robust_z FROM d JOIN a USING (city, district))
SELECT source, external_id, city, district, unit_price, median_unit_price, mad, robust_z FROM z
WHERE abs(robust_z) > 3
"""

QUALITY_REPORT = f"""
WITH d AS (SELECT * FROM listing_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY batch_id) = 1),
c AS (SELECT d.source, d.price AS stored_price, d.property_area_sqm AS size, {_blank('d.price_per_sqm')} AS ppsqm,
             k.price, k.city, k.district, k.area, k.property_type, k.bedrooms, k.bathrooms, k.unit_price
      FROM d JOIN ({_CLEAN_SELECT}) k USING (record_id)),
a AS (SELECT source, count(*) AS n_rows,
        count(*) FILTER (WHERE price IS NULL) AS missing_price,
        count(*) FILTER (WHERE city IS NULL) AS missing_city,
        count(*) FILTER (WHERE district IS NULL) AS missing_district,
        count(*) FILTER (WHERE area IS NULL) AS missing_area,
        count(*) FILTER (WHERE property_type IS NULL) AS missing_property_type,
        count(*) FILTER (WHERE bedrooms IS NULL) AS missing_bedrooms,
        count(*) FILTER (WHERE bathrooms IS NULL) AS missing_bathrooms,
        count(*) FILTER (WHERE size IS NULL) AS missing_property_area_sqm,
        count(*) FILTER (WHERE ppsqm IS NULL) AS missing_price_per_sqm,
        count(*) FILTER (WHERE stored_price <= 0) AS price_not_positive,
        count(*) FILTER (WHERE size <= 0) AS size_not_positive,
        count(*) FILTER (WHERE unit_price IS NOT NULL AND stored_price > 0 AND size > 0
                         AND abs(unit_price - stored_price / size) > 1) AS unit_price_mismatch
      FROM c GROUP BY source)
SELECT source, "check", n_failed, n_rows FROM a
UNPIVOT (n_failed FOR "check" IN (missing_price, missing_city, missing_district, missing_area,
         missing_property_type, missing_bedrooms, missing_bathrooms, missing_property_area_sqm,
         missing_price_per_sqm, price_not_positive, size_not_positive, unit_price_mismatch))
"""

PORTAL_CURRENT_ADS = f"""
WITH p AS (SELECT *, {_price('asking_price')} AS price FROM portal_listings),
l AS (SELECT * FROM p QUALIFY row_number() OVER (PARTITION BY ad_code
      ORDER BY captured_at DESC, price DESC NULLS LAST) = 1),
a AS (SELECT ad_code, min(captured_at) AS first_seen, max(captured_at) AS last_seen, count(*) AS n_captures,
             count(DISTINCT price) AS n_prices FROM p GROUP BY ad_code)
SELECT a.*, l.price, l.town, l.category FROM a JOIN l USING (ad_code)
"""

MERGE_SOURCES = f"""
WITH clean AS ({_CLEAN_SELECT})
SELECT source, external_id, scraped_date, price, city, property_type, bedrooms, bathrooms,
       CAST(property_area_sqm AS DOUBLE) AS property_area_sqm, amenities FROM clean
UNION ALL
SELECT 'portal', ad_code, captured_at, {_price('asking_price')}, {_city('town', PORTAL_TOWNS)}, category, rooms,
       baths, covered_m2, amenities FROM portal_listings
"""

SOURCE_PRICE_COMPARISON = f"""
WITH m AS ({MERGE_SOURCES})
SELECT city, property_type, source, count(*) AS n, quantile_cont(price / property_area_sqm, 0.5) AS median_unit
FROM m WHERE city IS NOT NULL AND price > 0 AND property_area_sqm > 0 GROUP BY ALL
"""

LATEST_CAPTURES = """
SELECT run_id, url, kind, arg_max(capture_id, (ok, fetched_at, capture_id)) AS capture_id,
       arg_max(fetched_at, (ok, fetched_at, capture_id)) AS fetched_at,
       arg_max(ok, (ok, fetched_at, capture_id)) AS ok,
       count(*) AS n_captures, count(*) FILTER (WHERE NOT ok) AS n_failed
FROM page_captures GROUP BY ALL
"""

CAPTURE_FAILURES = """
WITH e AS (SELECT run_id, url, kind, bool_or(ok) AS ever_ok FROM page_captures GROUP BY ALL)
SELECT f.run_id, f.kind, f.status_code, count(*) AS n_failed, count(DISTINCT f.url) AS n_urls,
       count(DISTINCT CASE WHEN NOT e.ever_ok THEN f.url END) AS n_never_ok
FROM page_captures f JOIN e USING (run_id, url, kind) WHERE NOT f.ok GROUP BY ALL
"""

VALIDATE_REQUESTS = f"""
WITH r AS (SELECT DISTINCT ON (run_id, request_no) * FROM crawl_requests),
n AS (SELECT *, lower({_trim('city')}) AS norm FROM r),
p AS (
  SELECT run_id, request_no, 'no_city' AS problem FROM n WHERE city IS NULL OR city = ''
  UNION ALL SELECT run_id, request_no, 'padded_city' FROM n WHERE city <> {_trim('city')}
  UNION ALL SELECT run_id, request_no, 'unknown_city' FROM n
            WHERE norm <> '' AND norm NOT IN (SELECT city FROM city_slugs)
  UNION ALL SELECT run_id, request_no, 'no_pages' FROM n WHERE max_pages < 1
  UNION ALL SELECT run_id, request_no, 'negative_cap' FROM n WHERE max_listings < 0
  UNION ALL SELECT a.run_id, a.request_no, 'repeated_city' FROM n a
            WHERE EXISTS (SELECT 1 FROM n b WHERE b.run_id = a.run_id AND b.norm = a.norm
                          AND b.request_no < a.request_no))
SELECT * FROM p
"""

LISTING_PRICE_INDEX = f"""
WITH clean AS ({_CLEAN_SELECT}),
m AS (SELECT source, external_id, month, price, city FROM (
        SELECT *, CAST(date_trunc('month', scraped_date) AS DATE) AS month FROM clean WHERE price IS NOT NULL)
      QUALIFY row_number() OVER (PARTITION BY source, external_id, month ORDER BY scraped_date DESC, record_id DESC) = 1),
p AS (SELECT m.city, m.month, ln(m.price / q.price) AS lr
      FROM m JOIN m q ON q.source = m.source AND q.external_id = m.external_id
                     AND CAST(q.month + INTERVAL 1 MONTH AS DATE) = m.month
      WHERE m.city IS NOT NULL),
g AS (SELECT city, month, count(*) AS n_pairs, avg(lr) AS mean_log_change FROM p GROUP BY ALL)
SELECT city, month, n_pairs, mean_log_change,
       100 * exp(sum(mean_log_change) OVER (PARTITION BY city ORDER BY month
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS index_value
FROM g
"""

COMPARABLE_LISTINGS = f"""
WITH {_CURRENT_CTE},
l AS (SELECT * FROM cur WHERE city IS NOT NULL AND property_type IS NOT NULL AND bedrooms IS NOT NULL
      AND price IS NOT NULL AND property_area_sqm > 0)
SELECT a.source, a.external_id,
       CAST(row_number() OVER (PARTITION BY a.source, a.external_id
            ORDER BY abs(b.property_area_sqm - a.property_area_sqm), b.last_seen DESC, b.source, b.external_id) AS INTEGER) AS rank,
       b.source AS comp_source, b.external_id AS comp_external_id, b.price AS comp_price,
       b.property_area_sqm - a.property_area_sqm AS size_gap, b.price - a.price AS price_gap
FROM l a JOIN l b USING (city, property_type, bedrooms)
WHERE (a.source, a.external_id) <> (b.source, b.external_id) QUALIFY rank <= 5
"""

MONTHLY_INVENTORY = f"""
WITH clean AS ({_CLEAN_SELECT}),
moments AS (SELECT unnest(generate_series(date_trunc('month', min(scraped_date)), max(scraped_date), INTERVAL 1 MONTH)) AS m FROM clean),
life AS (SELECT source, external_id, min(scraped_date) AS a, max(scraped_date) AS z FROM clean GROUP BY ALL),
stock AS (SELECT m, c.city, c.price FROM moments JOIN life ON a < m AND m <= z
          JOIN clean c ON c.source = life.source AND c.external_id = life.external_id AND c.scraped_date < m
          QUALIFY row_number() OVER (PARTITION BY m, c.source, c.external_id ORDER BY c.scraped_date DESC, c.record_id DESC) = 1)
SELECT city, CAST(m AS DATE) AS as_of, count(*) AS n_active, count(price) AS n_priced, median(price) AS median_price
FROM stock GROUP BY ALL
"""

AMENITY_PREMIUMS = f"""
WITH {_CURRENT_CTE},
l AS (SELECT * FROM cur WHERE city IS NOT NULL AND property_type IS NOT NULL AND bedrooms IS NOT NULL
      AND unit_price IS NOT NULL AND amenities IS NOT NULL),
names AS (SELECT DISTINCT unnest(amenities) AS amenity FROM l),
g AS (SELECT amenity, city, property_type, bedrooms,
             count(*) FILTER (WHERE list_contains(amenities, amenity)) AS n1,
             count(*) FILTER (WHERE NOT list_contains(amenities, amenity)) AS n0,
             median(unit_price) FILTER (WHERE list_contains(amenities, amenity))
             - median(unit_price) FILTER (WHERE NOT list_contains(amenities, amenity)) AS gap
      FROM l CROSS JOIN names GROUP BY ALL HAVING n1 > 0 AND n0 > 0)
SELECT amenity, count(*) AS n_groups, CAST(sum(n1) AS BIGINT) AS n_with, CAST(sum(n0) AS BIGINT) AS n_without,
       sum(gap * n1) / sum(n1) AS premium
FROM g GROUP BY amenity
"""

MATCH_ACROSS_SITES = f"""
WITH {_CURRENT_CTE}, merged AS ({MERGE_SOURCES}),
ads AS (SELECT * FROM merged WHERE source = 'portal'
        QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY scraped_date DESC NULLS LAST, price DESC NULLS LAST,
            property_area_sqm DESC NULLS LAST, bedrooms DESC NULLS LAST, city DESC NULLS LAST) = 1)
SELECT a.external_id AS ad_code, c.external_id, a.city, a.bedrooms, a.price AS ad_price, c.price AS listing_price,
       c.price - a.price AS price_gap
FROM ads a JOIN cur c ON c.source = 'adboard' AND a.city = c.city AND a.bedrooms = c.bedrooms
     AND abs(a.property_area_sqm - c.property_area_sqm) < 1 AND 10 * abs(a.price - c.price) <= a.price
QUALIFY row_number() OVER (PARTITION BY a.external_id ORDER BY abs(a.price - c.price),
                           abs(a.property_area_sqm - c.property_area_sqm), c.external_id) = 1
"""

CRAWL_STALLS = """
WITH c AS (SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY run_id ORDER BY fetched_at, capture_id) AS pause FROM page_captures),
p AS (SELECT *, count(*) FILTER (pause > INTERVAL 30 SECOND)
                OVER (PARTITION BY run_id ORDER BY fetched_at, capture_id ROWS UNBOUNDED PRECEDING) AS part FROM c),
a AS (SELECT run_id, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_captures,
             count(*) FILTER (NOT ok) AS n_failed FROM p GROUP BY run_id, part)
SELECT *, (epoch_us(started_at) - epoch_us(lag(ended_at) OVER (PARTITION BY run_id ORDER BY started_at))) / 1000000 AS stalled_seconds
FROM a
"""

SAVED_SEARCH_DIGEST = f"""
WITH {_CURRENT_CTE},
t AS (SELECT max(scraped_date) - INTERVAL 7 DAY AS since FROM listing_records),
o AS (SELECT source, external_id, price AS old_price FROM clean, t WHERE price IS NOT NULL AND scraped_date <= since
      QUALIFY row_number() OVER (PARTITION BY source, external_id ORDER BY scraped_date DESC, record_id DESC) = 1),
n AS (SELECT c.*, old_price, CASE WHEN first_seen > since THEN 'new' WHEN price < old_price THEN 'price_drop' END AS news
      FROM cur c LEFT JOIN o USING (source, external_id), t WHERE price IS NOT NULL),
s AS (SELECT search_id, {_city('city', SITE_CITIES)} AS scity, max_price, min_bedrooms,
             lower({_trim('property_type')}) AS stype FROM saved_searches)
SELECT search_id, source, external_id, news, price, old_price, coalesce(old_price > max_price, false) AS now_affordable
FROM s JOIN n ON (scity IS NULL OR scity = city) AND (max_price IS NULL OR price <= max_price)
  AND (min_bedrooms IS NULL OR bedrooms >= min_bedrooms) AND (stype IS NULL OR lower({_trim('property_type')}) = stype)
WHERE news IS NOT NULL
"""

BUILD_HOME_REGISTER = f"""
WITH {_CURRENT_CTE},
m AS ({MERGE_SOURCES}),
ads AS (SELECT * FROM m WHERE source = 'portal' QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY scraped_date DESC,
        price DESC NULLS LAST, property_area_sqm DESC NULLS LAST, bedrooms DESC NULLS LAST, city DESC NULLS LAST) = 1),
times AS (SELECT external_id, min(scraped_date) AS first_seen, max(scraped_date) AS last_seen FROM m WHERE source = 'portal' GROUP BY ALL),
pairs AS ({MATCH_ACROSS_SITES}),
offers AS (
  SELECT source AS home_source, external_id AS home_id, 0 AS rank, source AS o_source, external_id AS o_id,
         city, bedrooms, CAST(property_area_sqm AS DOUBLE) AS size, price, first_seen, last_seen FROM cur WHERE source = 'adboard'
  UNION ALL
  SELECT CASE WHEN p.external_id IS NULL THEN 'portal' ELSE 'adboard' END, coalesce(p.external_id, a.external_id), 1, 'portal',
         a.external_id, a.city, a.bedrooms, a.property_area_sqm, a.price, t.first_seen, t.last_seen
  FROM ads a JOIN times t USING (external_id) LEFT JOIN pairs p ON p.ad_code = a.external_id)
SELECT home_source AS source, home_id AS external_id, (array_agg(city ORDER BY rank))[1] AS city,
       (array_agg(bedrooms ORDER BY rank))[1] AS bedrooms, (array_agg(size ORDER BY rank))[1] AS property_area_sqm,
       count(*) AS n_offers, min(price) FILTER (price > 0) AS lowest_price, max(price) FILTER (price > 0) AS highest_price,
       (array_agg(o_source ORDER BY price, rank, o_id) FILTER (price > 0))[1] AS cheapest_source,
       (array_agg(o_id ORDER BY price, rank, o_id) FILTER (price > 0))[1] AS cheapest_id,
       min(first_seen) AS first_seen, max(last_seen) AS last_seen
FROM offers GROUP BY ALL
"""

BUILD_LISTING_VERSIONS = f"""
WITH clean AS ({_CLEAN_SELECT}),
seen AS (SELECT * FROM clean
         QUALIFY row_number() OVER (PARTITION BY source, external_id, scraped_date ORDER BY record_id DESC) = 1),
filled AS (
    SELECT source, external_id, scraped_date,
           last_value(price IGNORE NULLS) OVER so_far AS price,
           last_value(property_type IGNORE NULLS) OVER so_far AS property_type,
           last_value(bedrooms IGNORE NULLS) OVER so_far AS bedrooms,
           last_value(bathrooms IGNORE NULLS) OVER so_far AS bathrooms,
           last_value(property_area_sqm IGNORE NULLS) OVER so_far AS property_area_sqm,
           last_value(condition IGNORE NULLS) OVER so_far AS condition,
           last_value(furnishing IGNORE NULLS) OVER so_far AS furnishing
    FROM seen
    WINDOW so_far AS (PARTITION BY source, external_id ORDER BY scraped_date ROWS UNBOUNDED PRECEDING)),
states AS (SELECT *, concat_ws('|', coalesce(CAST(price AS VARCHAR), '(none)'),
                           coalesce(CAST(property_type AS VARCHAR), '(none)'),
                           coalesce(CAST(bedrooms AS VARCHAR), '(none)'),
                           coalesce(CAST(bathrooms AS VARCHAR), '(none)'),
                           coalesce(CAST(property_area_sqm AS VARCHAR), '(none)'),
                           coalesce(CAST(condition AS VARCHAR), '(none)'),
                           coalesce(CAST(furnishing AS VARCHAR), '(none)')) AS state
           FROM filled),
changes AS (SELECT *, CAST(state IS DISTINCT FROM lag(state) OVER (PARTITION BY source, external_id ORDER BY scraped_date) AS INTEGER) AS changed
            FROM states),
numbered AS (SELECT *, sum(changed) OVER (PARTITION BY source, external_id ORDER BY scraped_date) AS version FROM changes),
runs AS (SELECT source, external_id, min(scraped_date) AS valid_from, price, property_type, bedrooms, bathrooms, property_area_sqm, condition, furnishing,
                count(*) AS n_records
         FROM numbered GROUP BY source, external_id, version, price, property_type, bedrooms, bathrooms, property_area_sqm, condition, furnishing)
SELECT source, external_id, valid_from, lead(valid_from) OVER (PARTITION BY source, external_id ORDER BY valid_from) AS valid_to,
       price, property_type, bedrooms, bathrooms, property_area_sqm, condition, furnishing, n_records
FROM runs
"""

ALL = {
    "crawl_stalls": CRAWL_STALLS,
    "saved_search_digest": SAVED_SEARCH_DIGEST,
    "build_home_register": BUILD_HOME_REGISTER,
    "comparable_listings": COMPARABLE_LISTINGS,
    "monthly_inventory": MONTHLY_INVENTORY,
    "amenity_premiums": AMENITY_PREMIUMS,
    "match_across_sites": MATCH_ACROSS_SITES,
    "clean_listings": CLEAN_LISTINGS,
    "current_listings": CURRENT_LISTINGS,
    "price_summary": PRICE_SUMMARY,
    "city_counts": CITY_COUNTS,
    "type_counts": TYPE_COUNTS,
    "preview_listings": PREVIEW_LISTINGS,
    "market_overview": MARKET_OVERVIEW,
    "duplicate_deliveries": DUPLICATE_DELIVERIES,
    "text_attributes": TEXT_ATTRIBUTES,
    "late_arrivals": LATE_ARRIVALS,
    "price_history": PRICE_HISTORY,
    "build_listing_versions": BUILD_LISTING_VERSIONS,
    "days_on_market": DAYS_ON_MARKET,
    "stale_listings": STALE_LISTINGS,
    "new_listings_per_month": NEW_LISTINGS_PER_MONTH,
    "top_price_drops": TOP_PRICE_DROPS,
    "price_trends": PRICE_TRENDS,
    "market_profile": MARKET_PROFILE,
    "district_unit_prices": DISTRICT_UNIT_PRICES,
    "amenity_counts": AMENITY_COUNTS,
    "price_change_summary": PRICE_CHANGE_SUMMARY,
    "baseline_fair_value": BASELINE_FAIR_VALUE,
    "value_scores": VALUE_SCORES,
    "best_value": BEST_VALUE,
    "quality_report": QUALITY_REPORT,
    "portal_current_ads": PORTAL_CURRENT_ADS,
    "merge_sources": MERGE_SOURCES,
    "source_price_comparison": SOURCE_PRICE_COMPARISON,
    "latest_captures": LATEST_CAPTURES,
    "capture_failures": CAPTURE_FAILURES,
    "validate_requests": VALIDATE_REQUESTS,
    "select_index_pages": SELECT_INDEX_PAGES,
    "generate_synthetic_listings": GENERATE_SYNTHETIC_LISTINGS,
    "unit_price_outliers": UNIT_PRICE_OUTLIERS,
    "listing_price_index": LISTING_PRICE_INDEX,
}
