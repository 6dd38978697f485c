"""DuckDB SQL equivalents of the audit queries."""

from tillbook.functions.address import ADDRESS_KEYS
from tillbook.functions.sql import (
    NET,
    address_part,
    round_to_cents,
    feed,
    integer,
    normalised,
    number,
    start_of,
    stripped,
    time,
)
from tillbook.plans.loading.sql import FIRST_LOAD, union_per_table, rejected
from tillbook.schema import (
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    TABLES,
    Field,
    ForeignKey,
    FieldKind,
    Table,
)


def _violations_sql(table: Table, field: Field) -> str:
    parsed_value = {
        FieldKind.TEXT: "raw_value",
        FieldKind.KEYWORD: normalised("raw_value"),
        FieldKind.INTEGER: f"TRY_CAST({integer('raw_value')} AS {field.dtype})",
        FieldKind.NUMBER: f"TRY_CAST(round({number('raw_value')}, 2) AS {field.dtype})",
        FieldKind.TIME: time("raw_value"),
        FieldKind.JSON: "if(json_valid(raw_value), raw_value, NULL)",
    }[field.kind]
    too_long = (
        f"length({field.name}) > {field.max_length}" if field.max_length else "false"
    )
    return f"""
    SELECT '{table.name}' AS source_table, line_no, '{field.name}' AS column_name,
           CASE WHEN raw_value IS NULL THEN if({field.nullable}, NULL, 'not_null')
                WHEN {field.name} IS NULL OR {too_long} THEN 'type'
                WHEN NOT ({field.check or "true"}) THEN 'check' END AS violation,
           raw_value
    FROM (
        SELECT *, {parsed_value} AS {field.name}
        FROM (SELECT line_no, {field.name} AS raw_value FROM {feed(table)})
    )
    WHERE violation IS NOT NULL"""


def _key(table: Table, name: str, key_expr: str) -> str:
    return f"""
    SELECT '{table.name}' AS source_table, '{name}' AS key_name, {key_expr} AS key_value, line_no
    FROM {feed(table)}"""


def _dangling_references_sql(child: Table, fk: ForeignKey) -> str:
    return f"""
    SELECT '{child.name}' AS source_table, '{fk.column}' AS column_name, parent_id,
           count(*) AS row_count, min(line_no) AS first_line_no
    FROM (SELECT line_no, {integer(fk.column)} AS parent_id FROM {feed(child)})
    ANTI JOIN (SELECT {integer("id")} AS parent_id FROM {feed(fk.parent)}) USING (parent_id)
    WHERE parent_id IS NOT NULL GROUP BY parent_id"""


def _column_profile_sql(table: Table, name: str) -> str:
    return f"""
    SELECT '{table.name}' AS source_table, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS missing_count,
           count(*) FILTER ({stripped(name)} = '') AS blank_count,
           count({number(name)}) AS number_count, count({time(name)}) AS time_count,
           count(DISTINCT {name}) AS distinct_count, max(length({name}))::INTEGER AS max_length
    FROM {feed(table)}"""


def _field_change_sql(name: str) -> str:
    def field_expr(table_alias: str) -> str:
        key = ADDRESS_KEYS.get(name)
        return stripped(
            address_part(f"{table_alias}.address", key)
            if key
            else f"{table_alias}.{name}"
        )

    return f"""
    SELECT s.id AS customer_id, '{name}' AS field_name, {field_expr("s")} AS stored_value,
           {field_expr("f")} AS feed_value, line_no
    FROM latest JOIN stored_customers s USING (id) JOIN first_customers_feed f USING (line_no)
    WHERE feed_value <> '' AND feed_value IS DISTINCT FROM stored_value"""


def _constraint_queries(table: Table) -> list[str]:
    count_exprs = {("id", "unique"): "count(id) - count(DISTINCT id)"}
    if unique_key := ",".join(table.unique):
        key_not_null = " AND ".join(f"{name} IS NOT NULL" for name in table.unique)
        distinct_count = f"count(DISTINCT ({unique_key})) FILTER ({key_not_null})"
        count_exprs[unique_key, "unique"] = (
            f"count(*) FILTER ({key_not_null}) - {distinct_count}"
        )
    violations = {}
    for field in table.fields:
        if not field.nullable:
            violations[field.name, "not_null"] = f"{field.name} IS NULL"
        if field.max_length:
            violations[field.name, "type"] = (
                f"length({field.name}) > {field.max_length}"
            )
        if field.kind is FieldKind.JSON:
            violations[field.name, "type"] = f"NOT json_valid({field.name})"
        if field.check:
            violations[field.name, "check"] = f"NOT ({field.check})"
    for fk in table.foreign_keys:
        parent_ids = f"SELECT id FROM stored_{fk.parent.name}"
        violations[fk.column, "reference"] = f"{fk.column} NOT IN ({parent_ids})"
    count_exprs |= {
        rule: f"count(*) FILTER ({condition})" for rule, condition in violations.items()
    }
    return [
        f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name, '{rule}' AS rule,
                   {count_expr} AS broken_rows FROM stored_{table.name}"""
        for (column, rule), count_expr in count_exprs.items()
    ]


_UNION_ALL = "\nUNION ALL\n"

AUDIT_FEED_VALUES = _UNION_ALL.join(
    _violations_sql(t, field) for t in TABLES for field in t.values
)

AUDIT_FEED_REFERENCES = _UNION_ALL.join(
    _dangling_references_sql(child, fk) for child, fk in FOREIGN_KEYS
)

FEED_PROFILE = _UNION_ALL.join(
    _column_profile_sql(table, name) for table in TABLES for name in table.columns
)

AUDIT_STORE = _UNION_ALL.join(
    query for table in TABLES for query in _constraint_queries(table)
)

REPEATED_ORDERS = """
SELECT o.id AS order_id, original_id, customer_id, order_date, count(own.id) AS line_count,
       count(original.id) AS repeated_lines
FROM (
    SELECT *, min(id) OVER (PARTITION BY customer_id, order_date) AS original_id FROM stored_orders
) o
LEFT JOIN stored_order_items own ON own.order_id = o.id
LEFT JOIN stored_order_items original
       ON original.order_id = original_id AND original.product_id = own.product_id
      AND original.quantity = own.quantity AND original.unit_price = own.unit_price
      AND original.discount_percentage = own.discount_percentage
WHERE o.id > original_id GROUP BY ALL"""

_KEY_QUERIES = [
    *(_key(table, "id", f"{integer('id')}::VARCHAR") for table in TABLES),
    _key(CUSTOMERS, "email", normalised("email")),
    _key(
        ORDER_ITEMS,
        "order_product",
        f"{integer('order_id')} || ',' || {integer('product_id')}",
    ),
]

AUDIT_FEED_KEYS = f"""
SELECT source_table, key_name, key_value, count(*) AS row_count, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no
FROM ({_UNION_ALL.join(_KEY_QUERIES)})
WHERE key_value <> '' GROUP BY ALL HAVING count(*) > 1"""

_ADDRESS_COLUMNS = [
    f"{address_part('address', key)} AS {name}" for name, key in ADDRESS_KEYS.items()
]

PARSE_ADDRESSES = f"""
SELECT line_no,
       CASE WHEN address IS NULL THEN 'missing' WHEN NOT json_valid(address) THEN 'invalid'
            WHEN json_type(address) = 'OBJECT' THEN 'object' ELSE 'other' END AS kind,
       {", ".join(_ADDRESS_COLUMNS)}
FROM {feed(CUSTOMERS)}"""

LATE_FEED_ORDERS = f"""
SELECT {start_of("day", "sent")} AS order_day, count(*) AS order_rows,
       count(*) FILTER (delay > 86400000000) AS late_rows,
       max(delay) // 1000000 AS max_delay_seconds
FROM (
    SELECT sent, epoch_us(max(sent) OVER (ORDER BY line_no)) - epoch_us(sent) AS delay
    FROM (SELECT line_no, {time("order_date")} AS sent FROM {feed(ORDERS)})
    WHERE sent IS NOT NULL
)
GROUP BY 1"""

REJECT_REASON_SUMMARY = f"""{FIRST_LOAD}
SELECT source_table, reason, count(*) AS rejected_rows, count(*) / max(size) AS feed_share,
       min(line_no) AS first_line_no,
       {round_to_cents(f"sum({number('coalesce(total_amount, amount)')})")} AS stated_amount
FROM ({union_per_table(rejected)})
JOIN ({union_per_table(lambda t: f"SELECT count(*) AS size FROM {t.name}_raw")}) USING (source_table)
GROUP BY 1, 2"""

ORPHAN_ROOT_CAUSES = f"""{FIRST_LOAD},
rejects AS (
    SELECT source_table, line_no, reason, {integer("id")} AS raw_id,
           if(reason LIKE 'orphan%', reason[8:] || 's', NULL) AS parent_table,
           CASE reason WHEN 'orphan_customer' THEN {integer("customer_id")}
                       WHEN 'orphan_order' THEN {integer("order_id")}
                       WHEN 'orphan_product' THEN {integer("product_id")} END AS parent_id
    FROM ({union_per_table(rejected)})
),
parents AS (
    SELECT * FROM rejects QUALIFY line_no = max(line_no) OVER (PARTITION BY source_table, raw_id)
),
walk(source_table, line_no, reason, root_table, root_line_no, root_reason, depth,
     next_table, next_id)
AS (
    SELECT source_table, line_no, reason, source_table, line_no, reason, 0, parent_table, parent_id
    FROM rejects WHERE parent_table IS NOT NULL
    UNION ALL
    SELECT w.source_table, w.line_no, w.reason, next_table, p.line_no, coalesce(p.reason, 'absent'),
           depth + 1, p.parent_table, p.parent_id
    FROM walk w LEFT JOIN parents p ON p.source_table = next_table AND p.raw_id = next_id
    WHERE next_table IS NOT NULL
)
SELECT * EXCLUDE (next_table, next_id) FROM walk WHERE next_table IS NULL"""

FEED_TOTAL_CHECK = f"""{FIRST_LOAD}
SELECT line_no, {round_to_cents(number("f.total_amount"))} AS feed_total,
       {round_to_cents("coalesce(net, 0)")} AS computed_total,
       {round_to_cents("coalesce(rounded, 0)")} AS line_rounded_total,
       CASE WHEN feed_total IS NULL THEN 'unreadable' WHEN feed_total = computed_total THEN 'equal'
            WHEN feed_total = line_rounded_total THEN 'rounding' ELSE 'different' END AS verdict
FROM first_orders_rows r JOIN first_orders_feed f USING (line_no)
LEFT JOIN (
    SELECT order_id, sum({NET}) AS net, sum(round({NET}, 2)) AS rounded
    FROM first_order_items_rows WHERE outcome = 'inserted' GROUP BY 1
) ON order_id = r.id
WHERE outcome = 'inserted'"""

CUSTOMER_FEED_CHANGES = f"""{FIRST_LOAD},
latest AS (
    SELECT id, max(line_no) AS line_no
    FROM first_customers_rows WHERE outcome = 'matched' GROUP BY 1
)
{_UNION_ALL.join(map(_field_change_sql, ["name", "phone", *ADDRESS_KEYS]))}"""
