"""Reference SQL for the jobs in :mod:`ledgerline.jobs`, written for DuckDB.

Each constant states, in plain SQL over views named like the landed tables
(``sheet_rows``, ``file_manifest``, ``food_sales``), what one job returns.  The
test suite runs them in DuckDB and compares the results with the Spark jobs.
Money is cast from text, since DuckDB rounds a double to decimal differently.
The batch load is stated set-wise: an id's row comes from its earliest
accepted batch unless the id is already stored.
"""

from __future__ import annotations

from ledgerline.functions.text import MISSING_TOKENS, UNICODE_SPACES

SPACES = "'" + UNICODE_SPACES + "'"
TOKENS = ", ".join("'" + t + "'" for t in MISSING_TOKENS)
NUMBER = r"' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *'"


def _missing(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} IN ({TOKENS}))"


def _text(c: str) -> str:
    return f"CASE WHEN {_missing(c)} THEN 'nan' ELSE {c} END"


def _num(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, {NUMBER}) THEN try_cast(trim({c}) AS DOUBLE) END"


def _money(c: str) -> str:
    return (
        f"CASE WHEN NOT {_missing(c)} AND regexp_full_match({c}, {NUMBER}) "
        f"THEN try_cast(try_cast(trim({c}) AS DECIMAL(38,2)) AS DECIMAL(18,2)) END"
    )


def _date(c: str) -> str:
    return f"""CASE WHEN {_missing(c)} THEN NULL
        WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') THEN CAST(try_strptime({c}, '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL
             THEN CAST(try_strptime(substr({c}, 1, 10), '%Y-%m-%d') AS DATE)
        WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') THEN CAST(try_strptime({c}, '%m/%d/%Y') AS DATE)
        END"""


def _notation(c: str) -> str:
    return f"""CASE WHEN {_missing(c)} THEN 'missing'
        WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}') AND try_strptime({c}, '%Y-%m-%d') IS NOT NULL THEN 'iso_date'
        WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}:\\d{{2}}')
             AND try_strptime(substr({c}, 1, 10), '%Y-%m-%d') IS NOT NULL
             AND try_strptime(replace({c}, 'T', ' '), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'iso_datetime'
        WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}') AND try_strptime({c}, '%m/%d/%Y') IS NOT NULL THEN 'us_date'
        ELSE 'unreadable' END"""


def _blank(c: str) -> str:
    return f"(length(trim({c}, {SPACES})) = 0)"


# Typed sheet rows with every flag the cleaning rules use; one row per (file_id, sheet_row).
PREPARED_SHEET_ROWS = f"""
dedup AS (SELECT DISTINCT ON (file_id, sheet_row) * FROM sheet_rows),
typed AS (
  SELECT file_id, sheet_row, ID AS raw_id, Date AS raw_date, Region AS raw_region, City AS raw_city,
         Category AS raw_category, Product AS raw_product, Qty AS raw_qty, UnitPrice AS raw_unitprice,
         TotalPrice AS raw_totalprice,
         trim({_text('ID')}, {SPACES}) AS id,
         {_date('Date')} AS date,
         {_text('Region')} AS region, {_text('City')} AS city,
         {_text('Category')} AS category, {_text('Product')} AS product,
         {_num('Qty')} AS qnum, {_num('UnitPrice')} AS unum, {_num('TotalPrice')} AS tnum,
         CASE WHEN {_num('Qty')} IS NOT NULL THEN try_cast(trim(Qty) AS DECIMAL(38,18)) END AS qexact,
         {_money('UnitPrice')} AS unitprice, {_money('TotalPrice')} AS totalprice,
         CASE WHEN {_num('UnitPrice')} IS NOT NULL THEN try_cast(trim(UnitPrice) AS DECIMAL(38,2)) END AS uexact,
         CASE WHEN {_num('TotalPrice')} IS NOT NULL THEN try_cast(trim(TotalPrice) AS DECIMAL(38,2)) END AS texact
  FROM dedup),
flagged AS (
  SELECT *,
         length(id) = 0 AS no_id, date IS NULL AS no_date, tnum IS NULL AS no_total,
         {_blank('region')} AS blank_region, {_blank('category')} AS blank_category,
         {_blank('product')} AS blank_product,
         coalesce(qnum < 0, false) AS qty_negative, coalesce(unum < 0, false) AS unitprice_negative,
         coalesce(tnum < 0, false) AS totalprice_negative,
         coalesce(qnum IS NOT NULL AND CASE WHEN qexact IS NOT NULL THEN qexact <> floor(qexact)
                  ELSE qnum <> floor(qnum) END, false) AS qty_fractional,
         CASE WHEN qnum IS NOT NULL AND NOT coalesce(CASE WHEN qexact IS NOT NULL THEN qexact <> floor(qexact)
                   ELSE qnum <> floor(qnum) END, false)
              THEN try_cast(try_cast(trim(raw_qty) AS DECIMAL(38,0)) AS BIGINT) END AS qty
  FROM typed),
prepared AS (
  SELECT *,
         (no_id OR no_date OR no_total OR blank_region OR blank_category OR blank_product) AS incomplete,
         NOT (no_id OR no_date OR no_total OR blank_region OR blank_category OR blank_product)
           AND (qty_negative OR unitprice_negative OR totalprice_negative) AS negative,
         NOT (no_id OR no_date OR no_total OR blank_region OR blank_category OR blank_product)
           AND NOT (qty_negative OR unitprice_negative OR totalprice_negative) AS kept
  FROM flagged),
checked AS (
  SELECT *,
         kept AND coalesce(qnum > 2147483647, false) AS big_qty,
         kept AND (coalesce(qnum > 2147483647, false)
                   OR (unum IS NOT NULL AND (uexact IS NULL OR abs(uexact) >= 1e16))
                   OR (tnum IS NOT NULL AND (texact IS NULL OR abs(texact) >= 1e16))) AS out_of_range
  FROM prepared),
file_flags AS (
  SELECT file_id, count(*) AS rows_read, count_if(incomplete) AS n_incomplete,
         count_if(negative) AS n_negative, count_if(kept) AS n_kept,
         count_if(qty_fractional) AS n_fractional, count_if(out_of_range) AS n_out_of_range,
         bool_or(big_qty) AS has_big_qty
  FROM checked GROUP BY file_id),
dup_ids AS (
  SELECT file_id, count(*) AS n_dup FROM (
    SELECT file_id, id FROM checked WHERE kept GROUP BY file_id, id HAVING count(*) > 1) GROUP BY file_id),
decisions AS (
  SELECT f.*, coalesce(d.n_dup, 0) AS n_dup,
         CASE WHEN n_fractional > 0 THEN 'fractional_qty' WHEN coalesce(d.n_dup, 0) > 0 THEN 'duplicate_id'
              WHEN n_out_of_range > 0 THEN 'out_of_range' END AS reason
  FROM file_flags f LEFT JOIN dup_ids d USING (file_id)),
cleaned AS (
  SELECT c.file_id, c.sheet_row, c.id, c.date, c.region, c.city, c.category, c.product,
         CAST(c.qty AS INTEGER) AS qty, c.unitprice, c.totalprice
  FROM checked c JOIN file_flags f USING (file_id)
  WHERE c.kept AND f.n_fractional = 0 AND NOT f.has_big_qty)
"""

CLEAN_SHEET_ROWS = f"WITH {PREPARED_SHEET_ROWS} SELECT * FROM cleaned"

PARSE_SHEET_DATES = f"WITH {PREPARED_SHEET_ROWS} SELECT file_id, sheet_row, raw_date AS raw, date FROM checked"

PARSE_SHEET_NUMBERS = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, sheet_row, qty, qty_fractional, unitprice, totalprice FROM checked"""

NORMALIZE_SHEET_TEXT = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, sheet_row, id, region, city, category, product, length(id) = 0 AS id_empty,
       blank_region AS region_blank, blank_category AS category_blank, blank_product AS product_blank
FROM checked"""

INCOMPLETE_ROW_REPORT = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, sheet_row, no_id, no_date, no_total, blank_region, blank_category, blank_product
FROM checked WHERE incomplete"""

NEGATIVE_VALUE_REPORT = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, sheet_row, qty_negative, unitprice_negative, totalprice_negative FROM checked WHERE negative"""

PRIMARY_KEY_VIOLATIONS = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, id, count(*) AS n FROM checked WHERE kept GROUP BY file_id, id HAVING count(*) > 1"""

BATCH_REJECTION_REPORT = f"""WITH {PREPARED_SHEET_ROWS}
SELECT file_id, reason,
       CASE reason WHEN 'fractional_qty' THEN n_fractional WHEN 'duplicate_id' THEN n_dup
                   ELSE n_out_of_range END AS offending
FROM decisions WHERE reason IS NOT NULL"""

DATE_FORMAT_MIX = f"""WITH dedup AS (SELECT DISTINCT ON (file_id, sheet_row) * FROM sheet_rows),
n AS (SELECT file_id, {_notation('Date')} AS k FROM dedup)
SELECT file_id, count_if(k = 'missing') AS missing, count_if(k = 'iso_date') AS iso_date,
       count_if(k = 'iso_datetime') AS iso_datetime, count_if(k = 'us_date') AS us_date,
       count_if(k = 'unreadable') AS unreadable
FROM n GROUP BY file_id"""

DEDUPE_LANDING_COPIES = """
SELECT file_id, sheet_row, any_value(ID) AS ID, any_value(Date) AS Date, any_value(Region) AS Region,
       any_value(City) AS City, any_value(Category) AS Category, any_value(Product) AS Product,
       any_value(Qty) AS Qty, any_value(UnitPrice) AS UnitPrice, any_value(TotalPrice) AS TotalPrice,
       any_value(Notes) AS Notes, count(*) AS copies
FROM sheet_rows GROUP BY file_id, sheet_row"""

CONSTRAINT_VIOLATIONS = """
SELECT 'chk_qty_nonneg' AS check_name, count_if(qty < 0) AS violations FROM food_sales
UNION ALL SELECT 'chk_unitprice_nonneg', count_if(unitprice < 0) FROM food_sales
UNION ALL SELECT 'chk_totalprice_nonneg', count_if(totalprice < 0) FROM food_sales"""

PRODUCT_IN_MANY_CATEGORIES = f"""WITH {PREPARED_SHEET_ROWS}
SELECT product, list_sort(list(DISTINCT category)) AS categories, count(*) AS rows
FROM cleaned WHERE product IS NOT NULL GROUP BY product HAVING count(DISTINCT category) >= 2"""

DUPLICATE_IDS_ACROSS_FILES = f"""WITH {PREPARED_SHEET_ROWS}
SELECT id, count(DISTINCT file_id) AS files, count(*) AS rows,
       count(DISTINCT (date, region, city, category, product, qty, unitprice, totalprice)) = 1 AS same_values
FROM cleaned GROUP BY id HAVING count(DISTINCT file_id) >= 2"""

CONFLICTING_RESENT_ROWS = f"""WITH {PREPARED_SHEET_ROWS}
SELECT c.file_id, c.sheet_row, c.id,
       list_filter([
         CASE WHEN c.date IS DISTINCT FROM f.date THEN 'date' END,
         CASE WHEN c.region IS DISTINCT FROM f.region THEN 'region' END,
         CASE WHEN c.city IS DISTINCT FROM f.city THEN 'city' END,
         CASE WHEN c.category IS DISTINCT FROM f.category THEN 'category' END,
         CASE WHEN c.product IS DISTINCT FROM f.product THEN 'product' END,
         CASE WHEN c.qty IS DISTINCT FROM f.qty THEN 'qty' END,
         CASE WHEN c.unitprice IS DISTINCT FROM f.unitprice THEN 'unitprice' END,
         CASE WHEN c.totalprice IS DISTINCT FROM f.totalprice THEN 'totalprice' END], lambda x: x IS NOT NULL) AS changed
FROM cleaned c JOIN food_sales f ON c.id = f.id
WHERE len(list_filter([
         CASE WHEN c.date IS DISTINCT FROM f.date THEN 'date' END,
         CASE WHEN c.region IS DISTINCT FROM f.region THEN 'region' END,
         CASE WHEN c.city IS DISTINCT FROM f.city THEN 'city' END,
         CASE WHEN c.category IS DISTINCT FROM f.category THEN 'category' END,
         CASE WHEN c.product IS DISTINCT FROM f.product THEN 'product' END,
         CASE WHEN c.qty IS DISTINCT FROM f.qty THEN 'qty' END,
         CASE WHEN c.unitprice IS DISTINCT FROM f.unitprice THEN 'unitprice' END,
         CASE WHEN c.totalprice IS DISTINCT FROM f.totalprice THEN 'totalprice' END], lambda x: x IS NOT NULL)) > 0"""

LATE_SALES_REPORT = f"""WITH {PREPARED_SHEET_ROWS},
arrivals AS (SELECT file_id, min(received_at) AS received_at FROM file_manifest GROUP BY file_id)
SELECT c.file_id, c.sheet_row, c.id, c.date, a.received_at,
       CAST(CAST(timezone('UTC', a.received_at) AS DATE) - c.date AS INTEGER) AS days_late
FROM cleaned c JOIN arrivals a USING (file_id)
WHERE CAST(timezone('UTC', a.received_at) AS DATE) - c.date > 60"""

MANIFEST_DUPLICATES = """
SELECT file_id, count(*) AS registrations, count(DISTINCT file_manifest) AS distinct_rows
FROM file_manifest GROUP BY file_id HAVING count(*) >= 2"""

FILE_RECONCILIATION = """
WITH m AS (SELECT file_id, any_value(kind) AS kind FROM file_manifest GROUP BY file_id),
s AS (SELECT file_id, count(DISTINCT sheet_row) AS n FROM sheet_rows GROUP BY file_id),
w AS (SELECT DISTINCT file_id FROM workbook_files),
ids AS (SELECT file_id FROM m UNION SELECT file_id FROM s UNION SELECT file_id FROM w)
SELECT ids.file_id, m.file_id IS NOT NULL AS in_manifest, m.kind, coalesce(s.n, 0) AS sheet_rows,
       w.file_id IS NOT NULL AS in_workbooks
FROM ids LEFT JOIN m USING (file_id) LEFT JOIN s USING (file_id) LEFT JOIN w USING (file_id)"""

APPROX_TOP_PRODUCTS = f"""WITH {PREPARED_SHEET_ROWS}
SELECT product, count(*) AS count_estimate FROM cleaned GROUP BY product
HAVING count(*) >= 0.05 * (SELECT count(*) FROM cleaned)"""

DISTINCT_REGIONS = "SELECT DISTINCT region FROM food_sales"

REGION_LIST_PER_CATEGORY = """
SELECT category, string_agg(DISTINCT region, ', ' ORDER BY region) AS regions,
       count(DISTINCT region) AS n_regions
FROM food_sales GROUP BY category"""

CATEGORY_REGION_TOTALS = """
WITH c AS (SELECT DISTINCT category FROM food_sales),
r AS (SELECT DISTINCT region FROM food_sales WHERE region IS NOT NULL),
s AS (SELECT category, region, sum(totalprice) AS t FROM food_sales GROUP BY category, region)
SELECT c.category, r.region, CAST(coalesce(s.t, 0) AS DECIMAL(12,2)) AS total
FROM c CROSS JOIN r LEFT JOIN s ON s.category IS NOT DISTINCT FROM c.category AND s.region = r.region"""

CATEGORY_TOTALS = """
SELECT category, CAST(sum(totalprice) AS DECIMAL(12,2)) AS total, count(*) AS rows
FROM food_sales GROUP BY category"""

REGION_MONTH_TOTALS = """
SELECT region, CAST(date_trunc('month', date) AS DATE) AS month, sum(totalprice) AS total,
       count(*) AS rows, sum(qty) AS qty
FROM food_sales GROUP BY ALL"""

# Each of the 27 combinations of levels as a plain aggregation of its own.
SALES_SUBTOTALS = "\nUNION ALL\n".join(
    f"""SELECT '{place}' AS place_level, {region} AS region, {city} AS city, '{goods}' AS goods_level, {category} AS category,
       {product} AS product, '{time}' AS time_level, {period} AS period,
       CAST(sum(totalprice) AS DECIMAL(28,2)) AS total, CAST(sum(qty) AS BIGINT) AS qty, count(*) AS rows
FROM food_sales GROUP BY ALL"""
    for place, region, city in (("all", "NULL", "NULL"), ("region", "region", "NULL"), ("city", "region", "city"))
    for goods, category, product in (
        ("all", "NULL", "NULL"), ("category", "category", "NULL"), ("product", "category", "product"))
    for time, period in (
        ("all", "NULL::DATE"), ("year", "date_trunc('year', date)::DATE"), ("month", "date_trunc('month', date)::DATE"))
)

PRODUCT_RANKING_BY_REGION = """
WITH t AS (SELECT region, product, sum(totalprice) AS total FROM food_sales
           WHERE region IS NOT NULL AND totalprice IS NOT NULL GROUP BY region, product),
r AS (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total DESC, product ASC NULLS LAST) AS rank FROM t)
SELECT region, CAST(rank AS INTEGER) AS rank, product, total FROM r WHERE rank <= 5"""

REGION_SHARE_OF_CATEGORY = """
WITH p AS (SELECT category, region, sum(totalprice) AS total FROM food_sales GROUP BY category, region),
c AS (SELECT category, sum(totalprice) AS ct FROM food_sales GROUP BY category)
SELECT p.category, p.region, p.total,
       CASE WHEN c.ct <> 0 THEN CAST(p.total AS DOUBLE) / CAST(c.ct AS DOUBLE) END AS share
FROM p JOIN c ON p.category IS NOT DISTINCT FROM c.category"""

PRODUCT_CATALOG_EXTRACT = """
SELECT category, product, min(date) AS first_sold, max(date) AS last_sold, count(*) AS rows,
       sum(qty) AS qty, sum(totalprice) AS total, count(DISTINCT unitprice) AS unit_prices
FROM food_sales GROUP BY category, product"""

TOTAL_PRICE_MISMATCH = """
SELECT id, qty, unitprice, totalprice, CAST(qty * unitprice AS DECIMAL(28,2)) AS expected,
       CAST(totalprice - qty * unitprice AS DECIMAL(28,2)) AS difference
FROM food_sales
WHERE qty IS NOT NULL AND unitprice IS NOT NULL AND totalprice IS NOT NULL
  AND CAST(qty * unitprice AS DECIMAL(28,2)) <> totalprice"""

CITY_IN_MANY_REGIONS = """
SELECT city, list_sort(list(DISTINCT region) FILTER (WHERE region IS NOT NULL)) AS regions, count(*) AS rows
FROM food_sales WHERE city IS NOT NULL GROUP BY city HAVING count(DISTINCT region) >= 2"""

# Per fact column: nulls, distinct non-null values, and min / max rendered as text.
FACT_COLUMN_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, count_if({name} IS NULL) AS nulls, count(DISTINCT {name}) AS distinct_values,
       {render.format(f'min({name})')} AS min_value, {render.format(f'max({name})')} AS max_value FROM food_sales"""
    for name, render in [
        ("id", "{}"), ("date", "strftime({}, '%Y-%m-%d')"), ("region", "{}"), ("city", "{}"),
        ("category", "{}"), ("product", "{}"), ("qty", "CAST({} AS VARCHAR)"),
        ("unitprice", "CAST({} AS VARCHAR)"), ("totalprice", "CAST({} AS VARCHAR)"),
    ]
)

# Non-missing product texts grouped by their NFC form, where one form has two or more raw spellings.
UNICODE_VARIANT_PRODUCTS = f"""
WITH rows AS (SELECT DISTINCT ON (file_id, sheet_row) Product AS raw FROM sheet_rows),
texts AS (SELECT raw, count(*) AS n FROM rows WHERE NOT {_missing('raw')} GROUP BY raw)
SELECT nfc_normalize(raw) AS canonical, list_sort(list(raw)) AS variants, sum(n) AS rows
FROM texts GROUP BY nfc_normalize(raw) HAVING count(*) >= 2"""

# Region values that would fail the pivot or split one region over several columns.
REGION_NAME_CONFLICTS = f"""
WITH regions AS (SELECT DISTINCT region FROM food_sales),
forms AS (SELECT region, lower(trim(nfc_normalize(region), {SPACES})) AS canonical FROM regions),
counted AS (SELECT canonical, count(*) AS n FROM forms WHERE region IS NOT NULL GROUP BY canonical)
SELECT region,
       CASE WHEN region IS NULL THEN 'null' WHEN region = '' THEN 'empty'
            WHEN region IN ('Category', 'Grand Total') THEN 'reserved' ELSE 'variant' END AS problem,
       canonical
FROM forms LEFT JOIN counted USING (canonical)
WHERE region IS NULL OR region = '' OR region IN ('Category', 'Grand Total') OR counted.n >= 2"""

FACT_LOOKUP_BY_DATE = "SELECT * FROM food_sales WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'"
FACT_LOOKUP_BY_REGION = "SELECT * FROM food_sales WHERE region = 'Norland'"
FACT_LOOKUP_BY_CITY = "SELECT * FROM food_sales WHERE city = 'Caskfield'"
FACT_LOOKUP_BY_CATEGORY_PRODUCT = (
    "SELECT * FROM food_sales WHERE category = 'Granola' AND product = 'Honey Oat Cluster'"
)
FACT_ROWS = "SELECT * FROM food_sales"

# The load, stated set-wise: per id the cleaned row of its earliest accepted batch,
# unless the id is already stored.
LOAD_INSERTS = f"""{PREPARED_SHEET_ROWS},
arrivals AS (SELECT file_id, min(received_at) AS received_at FROM file_manifest GROUP BY file_id),
accepted AS (
  SELECT c.*, a.received_at FROM cleaned c JOIN decisions d USING (file_id)
  LEFT JOIN arrivals a USING (file_id) WHERE d.reason IS NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at IS NULL, received_at, file_id) AS pick
  FROM accepted),
inserts AS (
  SELECT file_id, sheet_row, id, date, region, city, category, product, qty, unitprice, totalprice
  FROM ranked WHERE pick = 1 AND id NOT IN (SELECT id FROM food_sales))"""

ROWS_TO_INSERT = f"WITH {LOAD_INSERTS} SELECT * FROM inserts"

# The rows an append to an external table receives: the inserts without their source position.
EXTERNAL_DB_APPEND = f"""WITH {LOAD_INSERTS}
SELECT id, date, region, city, category, product, qty, unitprice, totalprice FROM inserts"""

LOAD_SHEET_ROWS_TO_FACT = f"""WITH {LOAD_INSERTS}
SELECT * FROM food_sales
UNION ALL SELECT id, date, region, city, category, product, qty, unitprice, totalprice FROM inserts"""

# The last accepted batch holding an id decides its row, which replaces a stored one.
APPLY_CORRECTIONS = f"""WITH {LOAD_INSERTS},
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (
    PARTITION BY id ORDER BY received_at IS NULL DESC, received_at DESC, file_id DESC) AS place FROM accepted)
  WHERE place = 1)
SELECT id, date, region, city, category, product, qty, unitprice, totalprice, file_id FROM last
UNION ALL SELECT *, NULL FROM food_sales WHERE id NOT IN (SELECT id FROM last)"""

# A load without the files of one channel, with the file of each row.
WITHDRAW_SOURCE = f"""WITH {LOAD_INSERTS},
withdrawn AS (SELECT file_id FROM file_manifest WHERE source = 'partner_sftp'),
standing AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at IS NULL, received_at, file_id) AS place
  FROM accepted WHERE file_id NOT IN (SELECT file_id FROM withdrawn))
SELECT *, NULL AS file_id FROM food_sales
UNION ALL SELECT id, date, region, city, category, product, qty, unitprice, totalprice, file_id
FROM standing WHERE place = 1 AND id NOT IN (SELECT id FROM food_sales)"""

# Stored rows first, then each accepted batch's; a version equal to the one before it does not count.
_VALUES = "date, region, city, category, product, qty, unitprice, totalprice"
SALE_HISTORY = f"""WITH {LOAD_INSERTS},
versions AS (
  SELECT id, {_VALUES}, NULL::BIGINT AS file_id, NULL::TIMESTAMPTZ AS received_at, 0 AS step FROM food_sales
  UNION ALL SELECT id, {_VALUES}, file_id, received_at, CASE WHEN received_at IS NULL THEN 2 ELSE 1 END FROM accepted),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY step, received_at, file_id) AS place FROM versions),
changes AS (
  SELECT n.* FROM ordered n LEFT JOIN ordered o ON o.id = n.id AND o.place = n.place - 1
  WHERE o.id IS NULL OR {" OR ".join(f"n.{c} IS DISTINCT FROM o.{c}" for c in _VALUES.split(", "))})
SELECT id, row_number() OVER w AS version, {_VALUES}, file_id, received_at AS valid_from,
       lead(received_at) OVER w AS valid_to, lead(id) OVER w IS NULL AS current
FROM changes WINDOW w AS (PARTITION BY id ORDER BY place)"""

WRITE_WITH_CONSTRAINTS = f"""WITH {PREPARED_SHEET_ROWS},
writes AS (
  SELECT *, qty_fractional OR coalesce(qnum > 2147483647 OR qnum < -2147483648, false)
    OR (unum IS NOT NULL AND (uexact IS NULL OR abs(uexact) >= 1e16))
    OR (tnum IS NOT NULL AND (texact IS NULL OR abs(texact) >= 1e16)) AS misfit
  FROM checked WHERE NOT incomplete),
keys AS (SELECT file_id, max(n) AS most FROM (SELECT file_id, id, count(*) AS n FROM writes GROUP BY ALL) GROUP BY file_id),
found AS (
  SELECT file_id, count(*) AS n, bool_or(misfit) AS misfit, coalesce(bool_or(qty < 0), false) AS q,
         coalesce(bool_or(unitprice < 0), false) AS u, coalesce(bool_or(totalprice < 0), false) AS t
  FROM writes GROUP BY file_id),
named AS (
  SELECT file_id, n, CASE WHEN misfit THEN ['column_type'] ELSE list_filter([
    CASE WHEN most > 1 THEN 'primary_key' END, CASE WHEN q THEN 'chk_qty_nonneg' END,
    CASE WHEN u THEN 'chk_unitprice_nonneg' END, CASE WHEN t THEN 'chk_totalprice_nonneg' END],
    lambda name: name IS NOT NULL) END AS violated
  FROM found JOIN keys USING (file_id))
SELECT f.file_id, coalesce(violated, []) AS violated,
       CASE WHEN len(violated) = 0 THEN n ELSE 0 END AS rows_written
FROM (SELECT DISTINCT file_id FROM sheet_rows) f LEFT JOIN named USING (file_id)"""

# Per column and name, the spelling on most rows; the first in code point order where several are.
_RESPELLED = {
    c: f"""(SELECT value, first_value(value) OVER (PARTITION BY name ORDER BY n DESC, value) AS spelling
     FROM (SELECT {c} AS value, lower(trim(nfc_normalize({c}), {SPACES})) AS name, count(*) AS n
           FROM loaded WHERE {c} IS NOT NULL GROUP BY ALL))"""
    for c in ("region", "city", "category", "product")
}
UNIFY_NAME_SPELLINGS = f"""WITH loaded AS ({LOAD_SHEET_ROWS_TO_FACT})
SELECT id, date, r.spelling AS region, t.spelling AS city, c.spelling AS category, p.spelling AS product,
       qty, unitprice, totalprice
FROM loaded l LEFT JOIN {_RESPELLED["region"]} r ON l.region = r.value
LEFT JOIN {_RESPELLED["city"]} t ON l.city = t.value
LEFT JOIN {_RESPELLED["category"]} c ON l.category = c.value
LEFT JOIN {_RESPELLED["product"]} p ON l.product = p.value"""

LOAD_AUDIT_BY_FILE = f"""WITH {LOAD_INSERTS},
ins AS (SELECT file_id, count(*) AS n FROM inserts GROUP BY file_id)
SELECT d.file_id, d.rows_read,
       CASE WHEN d.reason = 'fractional_qty' THEN NULL ELSE d.n_incomplete END AS rows_incomplete,
       CASE WHEN d.reason = 'fractional_qty' THEN NULL ELSE d.n_negative END AS rows_negative,
       CASE WHEN d.reason = 'fractional_qty' THEN NULL ELSE d.n_kept END AS rows_in,
       CASE WHEN d.reason IS NULL THEN coalesce(ins.n, 0) ELSE 0 END AS rows_inserted,
       CASE WHEN d.reason IS NULL THEN 'loaded' ELSE 'rejected' END AS status, d.reason
FROM decisions d LEFT JOIN ins USING (file_id)"""

LOAD_RUN_TOTALS = f"""WITH audit AS ({LOAD_AUDIT_BY_FILE})
SELECT count(*) AS files, count_if(status = 'loaded') AS files_loaded,
       count_if(status = 'rejected') AS files_rejected, sum(rows_read) AS rows_read,
       sum(rows_incomplete) AS rows_incomplete, sum(rows_negative) AS rows_negative,
       sum(rows_in) AS rows_in, sum(rows_inserted) AS rows_inserted
FROM audit"""

RERUN_LOAD_IS_NOOP = f"""WITH audit AS ({LOAD_AUDIT_BY_FILE})
SELECT file_id, rows_read, rows_incomplete, rows_negative, rows_in, 0 AS rows_inserted, status, reason
FROM audit"""

STAGE_BATCH_ROWS = f"""WITH {LOAD_INSERTS}
SELECT file_id, id, date, region, city, category, product, qty, unitprice, totalprice
FROM accepted"""

QUARANTINE_REJECTED_ROWS = f"""WITH {LOAD_INSERTS}
SELECT c.file_id, c.sheet_row,
       CASE WHEN d.reason IS NOT NULL THEN 'batch_rejected' WHEN c.incomplete THEN 'incomplete'
            WHEN c.negative THEN 'negative' ELSE 'id_exists' END AS reason,
       c.raw_id AS "ID", c.raw_date AS "Date", c.raw_region AS "Region", c.raw_city AS "City",
       c.raw_category AS "Category", c.raw_product AS "Product", c.raw_qty AS "Qty",
       c.raw_unitprice AS "UnitPrice", c.raw_totalprice AS "TotalPrice"
FROM checked c JOIN decisions d USING (file_id)
WHERE NOT EXISTS (SELECT 1 FROM inserts i WHERE i.file_id = c.file_id AND i.sheet_row = c.sheet_row)"""

# The flagship summary over the stored fact table (rows without a region left out).
CATEGORY_REGION_SUMMARY_LONG = """
SELECT category, region, CAST(sum(totalprice) AS DECIMAL(12,2)) AS total
FROM food_sales WHERE region IS NOT NULL GROUP BY category, region"""
