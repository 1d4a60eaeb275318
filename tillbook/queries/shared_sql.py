"""DuckDB SQL expressions and common table expressions (CTEs) shared across queries."""

from tillbook.schemas import DIMENSIONS, FACT_COLUMNS, ORDER_COLUMNS, ORDER_DETAILS


def format_each(template: str, columns=ORDER_COLUMNS, separator: str = ", ") -> str:
    """Format ``template`` with each column name as ``{0}`` and join the results."""
    return separator.join(template.format(column) for column in columns)


def iso_date(column: str) -> str:
    """Build SQL that parses a strict yyyy-MM-dd date, yielding null if it is invalid."""
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {column} >= '0001' THEN TRY_CAST({column} AS DATE) END"""


def percentage(part: str, total: str) -> str:
    """Build SQL for 100 * part / total, rounded to two decimals using integer arithmetic.

    The expression is null if ``total`` is 0.
    """
    numerator, denominator = (
        f"CAST(abs({amount}) * 100 AS HUGEINT)" for amount in (part, total)
    )
    return f"""CAST(CAST((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0) AS BIGINT)
        * sign({part}) * sign({total}) * 0.01 AS DECIMAL(18, 2))"""


def unpivot_dimensions(table: str, dimensions=DIMENSIONS) -> str:
    """Build SQL that repeats each row per dimension, adding ``dimension`` and ``member``."""
    template = (
        "SELECT '{0}' AS dimension, CAST({0} AS VARCHAR) AS member, * FROM " + table
    )
    return f"({format_each(template, dimensions, ' UNION ALL ')})"


ORDER_COLUMNS_SQL = format_each("{0}")
DETAIL_COLUMNS_SQL = format_each("{0}", ORDER_DETAILS)
FACT_COLUMNS_SQL = format_each("{0}", FACT_COLUMNS)

DECIMAL_PATTERN = r"'[+-]?[0-9]+(\.[0-9]+)?'"

AMOUNTS = """
    TRY_CAST(CAST(quantity AS DECIMAL(19, 0)) * unit_price AS DECIMAL(18, 2)) AS gross_sales,
    TRY(CAST(round(CAST(quantity AS DECIMAL(19, 0)) * unit_price * discount, 2)
        AS DECIMAL(18, 2))) AS discount_amount,
    TRY(CAST(round(CAST(quantity AS DECIMAL(19, 0)) * unit_price * (1 - discount), 2)
        AS DECIMAL(18, 2))) AS net_sales"""

TOTAL_QUANTITY = "CAST(sum(quantity) AS BIGINT) AS total_quantity"
NET_SALES = "CAST(sum(net_sales) AS DECIMAL(28, 2)) AS net_sales"
MONEY_SUMS = f"""
    CAST(sum(gross_sales) AS DECIMAL(28, 2)) AS gross_sales,
    CAST(sum(discount_amount) AS DECIMAL(28, 2)) AS total_discount,
    {NET_SALES}"""
SUMS = f"{TOTAL_QUANTITY}, {MONEY_SUMS}"
STACKED_SUMS = f"""
    TRY_CAST(sum(quantity) FILTER (dimension <> 'payment_method') AS BIGINT) AS total_quantity,
    CAST(sum(gross_sales) FILTER (dimension = 'order_date') AS DECIMAL(28, 2)) AS gross_sales,
    CAST(sum(discount_amount) FILTER (dimension = 'order_date') AS DECIMAL(28, 2))
        AS total_discount,
    {NET_SALES}"""
RANGE_COUNTS = """
    count(*) FILTER (quantity <= 0) AS invalid_quantity,
    count(*) FILTER (unit_price < 0) AS invalid_price,
    count(*) FILTER (discount < 0 OR discount > 1) AS invalid_discount"""
ORDER_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"


def _split_csv(line: str) -> str:
    return f"""list_transform(
        regexp_extract_all(',' || {line}, ',("(?:[^"]|"")*"?|[^,]*)', 1),
        lambda field: nullif(
            CASE WHEN starts_with(field, '"')
                THEN replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"')
                ELSE field END, ''))"""


def _parse_number(column: str, sql_type: str, value_expr: str = "") -> str:
    return f"""CASE WHEN regexp_full_match(trim({column}, ' '), {DECIMAL_PATTERN})
        THEN TRY_CAST({value_expr or column} AS {sql_type}) END AS {column}"""


def cast_raw_orders(table: str) -> str:
    """Build SQL that casts the five non-string order columns of ``table`` to their types."""
    return f"""SELECT * REPLACE (
        CASE WHEN regexp_full_match(trim(order_id, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(order_id AS BIGINT) END AS order_id,
        {iso_date("order_date")} AS order_date,
        {_parse_number("quantity", "BIGINT", "split_part(quantity, '.', 1)")},
        {_parse_number("unit_price", "DECIMAL(18, 2)")},
        {_parse_number("discount", "DECIMAL(7, 4)")})
    FROM {table}"""


# CTEs that parse raw landing lines into ``priced``: typed records with derived amounts.
FILE_RECORDS = f"""
headers AS (SELECT file_id, {_split_csv("header")} AS names FROM landing_files),
records AS (
    SELECT file_id, names, {_split_csv("line")} AS fields
    FROM landing_lines JOIN headers USING (file_id)
    WHERE trim(line, ' ') <> ''),
raw AS (
    SELECT file_id, {format_each("fields[list_position(names, '{0}')] AS {0}")},
        len(fields) <> len(names) AS malformed
    FROM records),
typed AS ({cast_raw_orders("raw")}),
priced AS (SELECT file_id, {ORDER_COLUMNS_SQL}, {AMOUNTS} FROM typed)"""

IS_VALID = f"""{format_each("{0} IS NOT NULL", separator=" AND ")}
    AND quantity > 0 AND unit_price >= 0 AND discount BETWEEN 0 AND 1"""


def sequential_load(source: str, target: str) -> str:
    """Build CTEs that simulate loading ``source`` into ``target`` one file at a time.

    ``unstored`` holds the records whose order ID is not in ``target``. ``refused`` lists the files
    rejected for a null in a row whose order was not loaded by an earlier file.
    """
    return f"""
unstored AS (
    SELECT *, dense_rank() OVER (ORDER BY file_id) AS turn,
        list(DISTINCT file_id) OVER (PARTITION BY order_id) AS bringers,
        {format_each("{0} IS NULL", FACT_COLUMNS, " OR ")} AS has_null
    FROM {source} ANTI JOIN {target} USING (order_id)
    WHERE order_id IS NOT NULL),
progress(turn, accepted) AS (
    SELECT CAST(0 AS BIGINT), CAST([] AS BIGINT[])
    UNION ALL
    SELECT u.turn, CASE WHEN bool_or(has_null AND NOT list_has_any(bringers, accepted))
        THEN accepted ELSE list_append(accepted, file_id) END
    FROM progress p JOIN unstored u ON u.turn = p.turn + 1
    GROUP BY u.turn, file_id, accepted),
refused AS (SELECT file_id FROM unstored EXCEPT SELECT unnest(accepted) FROM progress)"""


def gated_load(target: str) -> str:
    """Build the quality-gated load CTEs, with new rows in ``appended`` and all in ``loaded``."""
    return f"""RECURSIVE {FILE_RECORDS},
passing AS (
    SELECT file_id FROM priced GROUP BY file_id
    HAVING count(DISTINCT order_id) = count(*) AND count(*) = count(*) FILTER ({IS_VALID})),
offered AS (SELECT * FROM priced SEMI JOIN passing USING (file_id)),
{sequential_load("offered", target)},
appended AS (
    SELECT file_id, {FACT_COLUMNS_SQL} FROM unstored ANTI JOIN refused USING (file_id)
    QUALIFY file_id = min(file_id) OVER (PARTITION BY order_id)),
failed AS (SELECT file_id FROM priced EXCEPT SELECT file_id FROM passing UNION FROM refused),
loaded AS (SELECT {FACT_COLUMNS_SQL} FROM {target} UNION ALL SELECT {FACT_COLUMNS_SQL} FROM appended)"""


GATED_LOAD = gated_load("order_facts")

# CTE that replaces invalid dates and non-finite numbers in the feed with nulls.
PARSED_FEED = f"""
readable AS (
    SELECT * REPLACE (
        {iso_date("order_date")} AS order_date,
        CASE WHEN isfinite(unit_price) THEN unit_price END AS unit_price,
        CASE WHEN isfinite(discount) THEN discount END AS discount)
    FROM order_feed)"""


def enrich_feed(table: str) -> str:
    """Build SQL that casts parsed feed prices and discounts to decimals and derives amounts."""
    return f"""SELECT *, {AMOUNTS} FROM (
        SELECT * REPLACE (
            TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(18, 2)) AS unit_price,
            TRY_CAST(CAST(discount AS VARCHAR) AS DECIMAL(7, 4)) AS discount)
        FROM {table})"""


def enrich_for_aggregation(table: str) -> str:
    """Build SQL that adds 28-digit amounts to valid feed rows.

    Amounts are computed in integer cents and basis points.
    """

    def amount_sql(basis_points: str) -> str:
        cents = f"(quantity * cents * {basis_points} + 5000) // 10000"
        return f"""CASE WHEN {basis_points} = 0 THEN 0 ELSE
            TRY(CAST(CAST({cents} AS DECIMAL(30, 0)) * 0.01 AS DECIMAL(28, 2))) END"""

    return f"""SELECT *, {amount_sql("10000")} AS gross_sales, {amount_sql("taken")} AS discount_amount,
        {amount_sql("(10000 - taken)")} AS net_sales
    FROM (
        SELECT *,
            CAST(TRY_CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(28, 2)) * 100 AS HUGEINT) AS cents,
            CAST(CAST(CAST(discount AS VARCHAR) AS DECIMAL(7, 4)) * 10000 AS INTEGER) AS taken
        FROM {table})"""


def null_propagating_sum(column: str, sql_type: str = "DECIMAL(28, 2)") -> str:
    """Build a SQL sum that is null on overflow or if any input is null (an earlier overflow)."""
    return f"CASE WHEN count({column}) = count(*) THEN TRY_CAST(sum({column}) AS {sql_type}) END"


# Adds CTEs for ``valid`` rows, the first row per new order (``unseen``) and the ``latest`` per order.
VALID_FEED = f"""{PARSED_FEED},
valid AS (SELECT * FROM readable WHERE {IS_VALID}),
unseen AS (
    SELECT * FROM valid ANTI JOIN order_facts USING (order_id)
    QUALIFY row_id = min(row_id) OVER (PARTITION BY order_id)),
latest AS (SELECT * FROM valid QUALIFY row_id = max(row_id) OVER (PARTITION BY order_id))"""


def drop_overflowing_rows(table: str) -> str:
    """Build SQL that enriches ``table`` and drops rows whose amounts overflow the fact schema."""
    return f"(SELECT * FROM ({enrich_feed(table)}) WHERE gross_sales IS NOT NULL)"
