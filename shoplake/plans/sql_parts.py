"""DuckDB SQL fragments shared across plans."""

EXTRACT_COLUMNS = (
    "order_id, order_date, customer_id, customer_name, customer_email, "
    "product_id, product_name, category, qty, unit_price, order_total, status"
)
FACT_COLUMNS = "order_id, order_date, customer_id, product_id, qty, unit_price, order_total, status"

_FIELD_PATTERN = r'(?:"(?:[^"]|"")*"|[^",\r\n]*)'
_RECORD_PATTERN = f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*"


def money(amount: str) -> str:
    """Return SQL that sums an amount using exact decimal arithmetic, treating nulls as 0."""
    return f"coalesce(sum(({amount})::DECIMAL(18, 2)), 0)::DOUBLE"


def parts(day: str) -> str:
    """Return SQL that extracts year, month and day columns from a date."""
    return f'year({day})::INTEGER AS "year", month({day})::INTEGER AS "month", day({day})::INTEGER AS "day"'


def ascii_lower(expr: str) -> str:
    """Return SQL that lowercases only the ASCII letters in a string."""
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def integer(expr: str) -> str:
    """Return SQL that parses a string as an integer, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def number(expr: str, pattern: str = "-?[0-9]+([.][0-9]+)?([eE][+-]?[0-9]+)?") -> str:
    """Return SQL that parses a string as a finite double, or null if invalid."""
    value = f"try_cast({expr} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({value}) THEN {value} END"


def iso_date(expr: str) -> str:
    """Return SQL that parses a string as an ISO date, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"


def csv_fields(record: str) -> str:
    """Return SQL that splits a CSV record into a list of unquoted fields."""
    unquoted = """CASE WHEN starts_with(v, '"') THEN replace(substr(v, 2, length(v) - 2), '""', '"') ELSE v END"""
    return f"list_transform(regexp_extract_all({record} || ',', '({_FIELD_PATTERN}),', 1), lambda v: {unquoted})"


def is_safe_filename(name: str) -> str:
    """Return a SQL predicate that checks whether a string is safe as a single path component."""
    return (
        f"({name} NOT IN ('', '.', '..') AND strlen({name}) <= 255 "
        f"AND NOT contains({name}, '/') AND NOT contains({name}, chr(0)))"
    )


# Dated orders joined to customers and products, before and after a CSV round trip.
JOINED_ORDERS_CTE = """
pairings AS (
    SELECT o.order_id, o.order_date::DATE AS order_date, o.customer_id, c.name AS customer_name,
           c.email AS customer_email, o.product_id, p.product_name, p.category,
           o.qty, o.unit_price, o.order_total, o.status, o.recorded_at
    FROM ops_orders o, ops_customers c, ops_products p
    WHERE c.customer_id = o.customer_id AND p.product_id = o.product_id AND o.order_date IS NOT NULL
),
extracted AS (
    SELECT * REPLACE (
        nullif(customer_name, '') AS customer_name, nullif(customer_email, '') AS customer_email,
        nullif(product_name, '') AS product_name, nullif(category, '') AS category, nullif(status, '') AS status
    )
    FROM pairings
)"""


def checked_lines(lines_table: str) -> str:
    """Return CTEs that skip headers, tag malformed lines with a rejection reason and select the valid lines."""
    return f"""
split_lines AS (
    SELECT *, CASE WHEN regexp_full_match(line, '{_RECORD_PATTERN}') THEN {csv_fields("line")} END AS f
    FROM {lines_table}
    WHERE line IS DISTINCT FROM '{EXTRACT_COLUMNS.replace(" ", "")}'
),
typed_lines AS (
    SELECT *, {integer("f[1]")} AS order_id, {iso_date("f[2]")} AS order_date,
           {integer("f[3]")} AS customer_id, nullif(f[4], '') AS customer_name,
           nullif(f[5], '') AS customer_email, {integer("f[6]")} AS product_id,
           nullif(f[7], '') AS product_name, nullif(f[8], '') AS category, {integer("f[9]")} AS qty,
           {number("f[10]")} AS unit_price, {number("f[11]")} AS order_total, nullif(f[12], '') AS status
    FROM split_lines
),
checked_lines AS (
    SELECT *,
           CASE WHEN f[1] = '' THEN 'order_id' WHEN f[2] = '' THEN 'order_date'
                WHEN f[3] = '' THEN 'customer_id' WHEN f[6] = '' THEN 'product_id' END AS missing_field,
           CASE WHEN order_id IS NULL THEN 'order_id' WHEN order_date IS NULL THEN 'order_date'
                WHEN customer_id IS NULL THEN 'customer_id' WHEN product_id IS NULL THEN 'product_id'
                WHEN f[9] <> '' AND qty IS NULL THEN 'qty'
                WHEN f[10] <> '' AND unit_price IS NULL THEN 'unit_price'
                WHEN f[11] <> '' AND order_total IS NULL THEN 'order_total' END AS bad_field,
           CASE WHEN coalesce(line, '') = '' THEN 'blank' WHEN f IS NULL THEN 'quoting'
                WHEN len(f) <> 12 THEN 'field_count' WHEN missing_field IS NOT NULL THEN 'missing'
                WHEN bad_field IS NOT NULL THEN 'bad_value' END AS reason
    FROM typed_lines
),
good_lines AS (SELECT {EXTRACT_COLUMNS}, extract_day, line_id FROM checked_lines WHERE reason IS NULL)"""


VALIDATED_LINES_CTE = checked_lines("raw_order_lines")

# Split raw files into records, each identified by its first line number. A multiline record spans from one
# line with an odd quote count to the next such line. Among overlapping candidates, alternate ones are kept.
FILE_RECORDS_CTE = f"""
file_texts AS (
    SELECT file_id, extract_day,
           regexp_extract_all(regexp_replace(decode(content), '^' || chr(65279), ''), '[^\\n]*\\n|[^\\n]+') AS texts
    FROM raw_order_files
),
file_lines AS (
    SELECT *, sum((length(text) - length(replace(text, '"', ''))) % 2) OVER (PARTITION BY file_id ORDER BY n) AS odd
    FROM (SELECT file_id, extract_day, unnest(texts) AS text, generate_subscripts(texts, 1) AS n FROM file_texts)
),
stretches AS (
    SELECT file_id, odd, min(n) AS n, lead(min(n)) OVER in_file AS last_n,
           string_agg(text, '' ORDER BY n) || lead(arg_min(text, n)) OVER in_file AS joined
    FROM file_lines WHERE odd > 0 GROUP BY file_id, odd WINDOW in_file AS (PARTITION BY file_id ORDER BY odd)
),
long_records AS (
    FROM (
        SELECT *, odd - row_number() OVER (PARTITION BY file_id ORDER BY odd) AS chain
        FROM stretches WHERE regexp_full_match(joined, '{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{11}}(?:\\r?\\n)?')
    )
    QUALIFY row_number() OVER (PARTITION BY file_id, chain ORDER BY odd) % 2 = 1
),
file_records AS (
    SELECT l.file_id, l.extract_day, l.n AS line_id,
           regexp_replace(if(l.n = r.n, r.joined, l.text), '\\r?\\n$', '') AS line
    FROM file_lines l ASOF LEFT JOIN long_records r ON r.file_id = l.file_id AND l.n >= r.n
    WHERE r.n IS NULL OR l.n = r.n OR l.n > r.last_n
)"""

# Bronze after loading all pending extract days.
RELOADED_CTE = f"""{VALIDATED_LINES_CTE},
reloaded AS (
    SELECT {EXTRACT_COLUMNS}, extract_day FROM bronze_orders
    WHERE extract_day NOT IN (SELECT extract_day FROM raw_order_lines)
    UNION ALL
    SELECT {EXTRACT_COLUMNS}, extract_day FROM good_lines
)"""

# Each request with its target path, or null if the path is unsafe.
TARGETS_CTE = f"""
targets AS (
    SELECT *, coalesce(nullif(string_split(url, '/')[-1], ''), 'download.bin') AS filename,
           CASE WHEN {is_safe_filename("source_id")} AND {is_safe_filename("filename")}
                THEN concat_ws('/', 'files', source_id, coalesce(run_date, requested_at::DATE), filename)
           END AS out_path
    FROM ingest_requests
)"""

# The URLs that can be fetched.
GOOD_URLS_CTE = """
good_urls AS (
    SELECT url, octet_length(body) AS bytes, sha256(body) AS checksum
    FROM http_responses WHERE http_status < 400 AND wait_ms <= 30000 AND body IS NOT NULL
)"""

# The outcome of each request with a safe target path, processed in request order.
INGEST_OUTCOMES_CTE = f"""{TARGETS_CTE}, {GOOD_URLS_CTE},
blocked AS (
    SELECT DISTINCT t.out_path FROM (SELECT DISTINCT out_path FROM targets) t JOIN landed_files l
    ON starts_with(l.out_path, t.out_path || '/') OR starts_with(t.out_path, l.out_path || '/')
),
tried AS (
    SELECT t.*, g.bytes, g.checksum, octet_length(l.content) AS landed_bytes,
           l.out_path IS NOT NULL OR count(g.url) OVER (
               PARTITION BY t.out_path ORDER BY request_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) > 0 AS existed
    FROM targets t LEFT JOIN blocked b ON b.out_path = t.out_path
    LEFT JOIN good_urls g ON g.url = if(b.out_path IS NULL, t.url, NULL)
    LEFT JOIN landed_files l ON l.out_path = t.out_path
    WHERE t.out_path IS NOT NULL
),
played AS (
    SELECT *, CASE WHEN existed AND NOT force THEN 'SKIP' WHEN checksum IS NOT NULL THEN 'OK' END AS status
    FROM tried
)"""

# Parse the CSV feed files, then unnest them to one row per data record.
FEEDS_CTE = f"""
texts AS (
    SELECT out_path, modified_at, regexp_replace(try(decode(content)), '^' || chr(65279), '') AS body
    FROM landed_files WHERE ends_with(out_path, '.csv')
),
split_files AS (
    SELECT out_path, modified_at,
           list_transform(regexp_extract_all(body, '(?:[^"\\r\\n]|"[^"]*")+'), lambda r: {csv_fields("r")}) AS records
    FROM texts WHERE regexp_full_match(body, '{_RECORD_PATTERN}(?:\\r?\\n{_RECORD_PATTERN})*')
),
feeds AS (
    SELECT out_path, modified_at, len(records) - 1 AS later_records,
           CASE WHEN len(string_split(out_path, '/')) > 2 THEN string_split(out_path, '/')[2] END AS source_id,
           list_transform(records[1], lambda n: {ascii_lower("n")}) AS column_names,
           list_filter(records[2:], lambda r: len(r) = len(records[1])) AS data_records
    FROM split_files WHERE len(records) > 0
),
feed_records AS (
    SELECT out_path, source_id, column_names,
           unnest(data_records) AS f, generate_subscripts(data_records, 1) AS record_no
    FROM feeds
)"""
