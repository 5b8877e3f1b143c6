"""What the catalog queries return, stated in DuckDB SQL. The tests compare the two."""

FILLED_COLUMNS = """
    * EXCLUDE (videos) REPLACE (
        coalesce(discount, 0) AS discount,
        coalesce(what_customers_said, 'No Review') AS what_customers_said,
        coalesce(seller_information, 'Not Available') AS seller_information,
        coalesce(variations, 'No Variations') AS variations,
        coalesce(seller_name, 'Unknown Seller') AS seller_name)
"""

WITH_FILLED = f"""
WITH raw AS (
    SELECT * REPLACE (
        CASE WHEN NOT isnan(rating) THEN rating END AS rating,
        CASE WHEN NOT isnan(initial_price) THEN initial_price END AS initial_price,
        CASE WHEN NOT isnan(discount) THEN discount END AS discount,
        CASE WHEN NOT isnan(final_price) THEN final_price END AS final_price)
    FROM catalog_raw),
filled AS (SELECT {FILLED_COLUMNS} FROM raw)
"""

_COLUMNS = {
    "product_id": "bigint",
    "title": "string",
    "product_description": "string",
    "category": "string",
    "rating": "double",
    "ratings_count": "bigint",
    "initial_price": "double",
    "discount": "double",
    "final_price": "double",
    "seller_name": "string",
    "seller_information": "string",
    "variations": "string",
    "what_customers_said": "string",
    "videos": "string",
}
_NUMBERED_COLUMNS = [
    (number, *column) for number, column in enumerate(_COLUMNS.items(), start=1)
]

_TYPED_VALUES = ", ".join(
    f"CASE WHEN is_readable THEN cells[{number}].as_{data_type} END AS {name}"
    for number, name, data_type in _NUMBERED_COLUMNS
)
_ALL_CASTS_VALID = " AND ".join(
    f"(cells[{number}].as_string IS NULL OR cells[{number}].as_{data_type} IS NOT NULL)"
    for number, _, data_type in _NUMBERED_COLUMNS
)

WITH_PARSED = f"""
WITH unquoted AS (
    SELECT record_no, record_text,
        [CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
         FOR field IN regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM catalog_csv
    WHERE record_text <> '{",".join(_COLUMNS)}'),
unmarked AS (
    SELECT * REPLACE (
        [CASE WHEN field NOT IN (
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN field END
         FOR field IN texts] AS texts)
    FROM unquoted),
split AS (
    SELECT record_no, record_text,
        [struct_pack(
            as_string := field,
            as_bigint := CASE WHEN regexp_full_match(field, '-?[0-9]+')
                THEN try_cast(field AS BIGINT) END,
            as_double := CASE WHEN regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END)
         FOR field IN texts] AS cells
    FROM unmarked),
parsed AS (
    SELECT record_no, {_TYPED_VALUES},
        CASE WHEN NOT is_readable THEN record_text END AS rejected_text
    FROM (SELECT *, len(cells) = 14 AND {_ALL_CASTS_VALID} AS is_readable FROM split))
"""

CSV_SCAN = f"{WITH_PARSED} SELECT * EXCLUDE (record_no) FROM parsed"

INFER_SCHEMA = WITH_PARSED + " UNION ALL ".join(f"""
    SELECT {number} AS column_no, '{name}' AS column_name,
        CASE count(cell.as_string)
            WHEN 0 THEN 'string'
            WHEN count(cell.as_bigint) THEN 'bigint'
            WHEN count(cell.as_double) THEN 'double'
            ELSE 'string' END AS data_type,
        count(*) - count(cell.as_string) AS missing_count
    FROM (SELECT cells[{number}] AS cell FROM split WHERE len(cells) = 14)
    """ for number, name, _ in _NUMBERED_COLUMNS)

HEAD_TAIL = f"""{WITH_PARSED},
readable AS (SELECT * EXCLUDE (rejected_text) FROM parsed WHERE rejected_text IS NULL),
edges AS (
    (SELECT 'head' AS edge, * FROM readable ORDER BY record_no LIMIT 5)
    UNION ALL
    (SELECT 'tail' AS edge, * FROM readable ORDER BY record_no DESC LIMIT 5))
SELECT edge, (row_number() OVER (PARTITION BY edge ORDER BY record_no))::INT AS place,
    * EXCLUDE (edge)
FROM edges
"""

CLEAN = f"{WITH_FILLED} SELECT DISTINCT *, final_price AS total_amount FROM filled"

SHAPE = f"""{WITH_FILLED}
SELECT 'raw' AS stage, count(*) AS n_rows, 14 AS n_columns FROM raw
UNION ALL
SELECT 'deduplicated', count(*), 13 FROM (SELECT DISTINCT * FROM filled)
"""

NULL_REPORT = WITH_FILLED + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {number} AS column_no, '{data_type}' AS data_type,
        (SELECT count(*) - count({name}) FROM raw) AS nulls_before,
        ({"NULL" if name == "videos" else f"SELECT count(*) - count({name}) FROM filled"})
            AS nulls_after
    """ for number, name, data_type in _NUMBERED_COLUMNS)

HIGH_DISCOUNT = f"{WITH_FILLED} SELECT * FROM filled WHERE discount > 80"

HIGH_RATING = f"{WITH_FILLED} SELECT * FROM filled WHERE rating > 4"

PRICE_LIST = f"""{WITH_FILLED}
SELECT product_id, title, category, initial_price, discount, final_price FROM filled
"""

DUPLICATE_REPORT = f"""{WITH_FILLED},
stages AS (
    SELECT product_id, 'raw' AS stage FROM raw
    UNION ALL SELECT product_id, 'distinct' FROM (SELECT DISTINCT * FROM raw)
    UNION ALL SELECT product_id, 'clean' FROM (SELECT DISTINCT * FROM filled))
SELECT product_id,
    count(*) FILTER (stage = 'raw') AS raw_rows,
    count(*) FILTER (stage = 'distinct') AS distinct_rows,
    count(*) FILTER (stage = 'clean') AS clean_rows
FROM stages GROUP BY product_id HAVING raw_rows > 1
"""
