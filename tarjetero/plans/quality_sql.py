"""DuckDB reference queries for the audit and cleaning jobs."""

from tarjetero.plans.inputs_sql import BALANCES_CTE, band_sql, day, union_all_sql
from tarjetero.schemas import WAREHOUSE_TABLES, get_column_names


def _check_sql(
    check_name: str, name: str | None, value: str, amount: str, source: str
) -> str:
    column_literal = f"'{name}'" if name else "NULL::VARCHAR"
    return f"""
    SELECT '{check_name}' AS check_name, {column_literal} AS column_name, ({value})::VARCHAR AS value,
           ({amount})::BIGINT AS amount
    FROM {source}"""


def _audit_sql(
    table: str, domains: list[str], ranges: list[str], *extra_checks: str
) -> str:
    return union_all_sql(
        _check_sql("rows", None, "NULL", "count(*)", table),
        *(
            _check_sql("filled", c, "NULL", f"count({c})", table)
            for c in get_column_names(table)
        ),
        *(
            _check_sql("domain", c, c, "count(*)", f"{table} GROUP BY {c}")
            for c in domains
        ),
        *(
            _check_sql(agg, c, f"{agg}({c})", "NULL", table)
            for c in ranges
            for agg in ("min", "max")
        ),
        *extra_checks,
    )


def _max_names_sql(table: str, keys: str, name: str) -> str:
    counts_per_key = (
        f"(SELECT count(DISTINCT {name}) AS n FROM {table} GROUP BY {keys})"
    )
    return _check_sql("max_names", keys, "NULL", "max(n)", counts_per_key)


def _key_audit_sql(table: str, date_column: str, key: str, value_column: str) -> str:
    return f"""
    WITH parsed AS (SELECT *, {day(date_column)} AS day FROM {table}),
    usable AS (SELECT * FROM parsed WHERE identificacion IS NOT NULL AND day IS NOT NULL),
    keyed AS (SELECT count(*) AS n, count(DISTINCT {value_column}) AS versions FROM usable GROUP BY {key})
    SELECT '{table}' AS table_name, count(*) AS row_count,
           count(*) - count(identificacion) AS null_ids, count(*) - count(day) AS bad_dates,
           (SELECT count(*) FROM keyed) AS key_count,
           (SELECT count(*) FROM keyed WHERE n > 1) AS repeated_keys,
           (SELECT count(*) FROM keyed WHERE versions > 1) AS conflicting_keys,
           (SELECT min(day) FROM usable) AS first_date, (SELECT max(day) FROM usable) AS last_date
    FROM parsed"""


def _profile_sql(table: str, name: str) -> str:
    return f"""
    SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count({name}) AS non_null, count(DISTINCT {name}) AS distinct_values,
           min({name})::VARCHAR AS min_value, max({name})::VARCHAR AS max_value
    FROM {table}"""


def _violations_sql(
    rule: str, table: str, key_1: str, key_2: str, value_column: str
) -> str:
    return f"""
    SELECT '{rule}' AS rule, {key_1}::VARCHAR AS key_1, {key_2}::VARCHAR AS key_2,
           count(DISTINCT {value_column}) AS distinct_values,
           min({value_column}) AS least_value, max({value_column}) AS greatest_value
    FROM {table} GROUP BY ALL HAVING distinct_values > 1"""


def _orphan_keys_sql(
    relation: str, child_table: str, parent_table: str, key: str
) -> str:
    return f"""
    SELECT '{relation}' AS relation, {key} AS key_value, count(*) AS row_count
    FROM {child_table} ANTI JOIN {parent_table} USING ({key}) GROUP BY ALL"""


def _unpivot_sql(*qualified_columns: str) -> str:
    pairs = (column.split(".") for column in qualified_columns)
    return union_all_sql(
        *(f"SELECT '{c}' AS column_name, {c} AS value FROM {t}" for t, c in pairs)
    )


AUDIT_CUSTOMERS = _audit_sql(
    "clientes",
    ["tipo_documento", "clasificacion", "tipo_tarjeta", "estado_tarjeta"],
    ["fecha_apertura_tarjeta"],
    _check_sql(
        "lowered",
        "tipo_documento",
        "lower(tipo_documento)",
        "count(*)",
        "clientes GROUP BY 3",
    ),
    _max_names_sql("clientes", "identificacion", "nombre"),
    _max_names_sql("clientes", "identificacion,tipo_documento", "nombre"),
)

AUDIT_TRANSACTIONS = _audit_sql(
    "transacciones",
    ["estado"],
    ["fecha_transaccion", "valor_compra"],
    _check_sql(
        "distinct",
        "id_transaccion",
        "NULL",
        "count(DISTINCT id_transaccion)",
        "transacciones",
    ),
)

AUDIT_CATEGORIES = _audit_sql(
    "categorias_consumo",
    ["nombre_categoria", "ciudad", "departamento"],
    [],
    _max_names_sql("categorias_consumo", "codigo_categoria", "nombre_categoria"),
)

AUDIT_BALANCES_AND_EXITS = union_all_sql(
    _key_audit_sql("rachas", "corte_mes", "identificacion, day", "saldo"),
    _key_audit_sql("retiros", "fecha_retiro", "identificacion", "day"),
)

PROFILE_COLUMNS = union_all_sql(
    *(_profile_sql(t, c) for t in WAREHOUSE_TABLES for c in get_column_names(t))
)

NAMES_PER_ID = """
SELECT identificacion, len(list_distinct(list(nombre))) AS cantidad,
       len(list_distinct(list(lower(tipo_documento)))) AS document_types
FROM clientes
GROUP BY ALL
"""

DEPENDENCY_VIOLATIONS = union_all_sql(
    _violations_sql(
        "customer_name", "clientes", "identificacion", "lower(tipo_documento)", "nombre"
    ),
    _violations_sql(
        "code_name",
        "categorias_consumo",
        "codigo_categoria",
        "NULL",
        "nombre_categoria",
    ),
    _violations_sql(
        "city_region", "categorias_consumo", "ciudad", "NULL", "departamento"
    ),
)

REPEATED_TRANSACTION_IDS = """
SELECT id_transaccion, count(*) AS row_count, count(DISTINCT t) AS versions,
       count(DISTINCT identificacion) AS customers
FROM transacciones t
WHERE id_transaccion IS NOT NULL
GROUP BY ALL
HAVING row_count > 1
"""

_DATE_CELLS = _unpivot_sql(
    "clientes.fecha_apertura_tarjeta",
    "transacciones.fecha_transaccion",
    "rachas.corte_mes",
    "retiros.fecha_retiro",
)

DATE_TEXT_QUALITY = f"""
SELECT column_name,
       CASE WHEN value IS NULL THEN 'missing'
            WHEN value = day::VARCHAR THEN 'date'
            WHEN day IS NOT NULL THEN 'timestamp'
            WHEN value = '0' THEN 'zero'
            WHEN value SIMILAR TO '[0-9][0-9]?/[0-9][0-9]?/[0-9]{{4}}' THEN 'day_first'
            ELSE 'other' END AS form,
       count(*) AS row_count, min(day) AS first_date, max(day) AS last_date
FROM (SELECT *, {day("value")} AS day FROM ({_DATE_CELLS}))
GROUP BY ALL
"""

_LOOSE_DAY = r"regexp_extract(value, '^\s*([-/0-9]+)([ T]\d+:[0-9:.]+Z?)?\s*$', 1)"

DATE_REPAIR_CANDIDATES = f"""
SELECT * EXCLUDE (loose),
       try_strptime(loose, ['%d/%m/%Y', '%Y/%m/%d', '%Y-%m-%d', '%m/%d/%Y'])::DATE AS suggestion,
       nullif(try_strptime(loose, '%m/%d/%Y')::DATE, suggestion) AS alternative
FROM (SELECT *, count(*) AS row_count, {_LOOSE_DAY} AS loose FROM ({_DATE_CELLS}) GROUP BY ALL)
WHERE {day("value")} IS NULL AND year(suggestion) > 0
"""

RESTATED_BALANCES = f"""
WITH {BALANCES_CTE}
SELECT *, {band_sql("lowest")} AS lowest_band, {band_sql("highest")} AS highest_band
FROM (SELECT identificacion, day AS corte_mes, min(saldo) AS lowest, max(saldo) AS highest
      FROM balances
      WHERE identificacion IS NOT NULL AND day IS NOT NULL
      GROUP BY ALL
      HAVING count(DISTINCT saldo) > 1)
"""

ORPHAN_KEYS = union_all_sql(
    _orphan_keys_sql(
        "transaction_customer", "transacciones", "clientes", "identificacion"
    ),
    _orphan_keys_sql(
        "transaction_category",
        "transacciones",
        "categorias_consumo",
        "codigo_categoria",
    ),
    _orphan_keys_sql("balance_customer", "rachas", "clientes", "identificacion"),
    _orphan_keys_sql("exit_balance", "retiros", "rachas", "identificacion"),
)

BALANCE_CALENDAR_COVERAGE = f"""
WITH {BALANCES_CTE}
SELECT month_start, count(DISTINCT day) AS cutoffs, count(day) AS row_count,
       count(DISTINCT identificacion) AS customers,
       count(*) FILTER (month(day + 1) = month(day)) AS off_cycle_rows
FROM (SELECT unnest(generate_series(date_trunc('month', min(day)), max(day),
                                    INTERVAL 1 MONTH))::DATE AS month_start
      FROM calendar)
LEFT JOIN balances ON date_trunc('month', day) = month_start
GROUP BY ALL
"""

_CODED_CELLS = _unpivot_sql(
    "clientes.clasificacion",
    "clientes.tipo_tarjeta",
    "clientes.estado_tarjeta",
    "transacciones.estado",
)

TYPO_CANDIDATES = f"""
WITH counted AS (
    SELECT *, lower(value) AS text, count(*) AS n
    FROM ({_CODED_CELLS})
    WHERE value IS NOT NULL
    GROUP BY ALL
)
SELECT DISTINCT ON (column_name, a.value)
       column_name, a.value, a.n AS row_count, b.value AS suggestion, b.n AS suggestion_rows
FROM counted a JOIN counted b USING (column_name)
WHERE b.n >= 5 * a.n AND list_bool_or([
    left(a.text, i) = left(b.text, i) AND (
        substr(a.text, i + 2) IN (substr(b.text, i + 1), substr(b.text, i + 2))
        OR substr(a.text, i + 1) = substr(b.text, i + 2))
    FOR i IN range(length(a.text) + 1)])
ORDER BY b.n DESC, b.value
"""

CLEAN_CUSTOMERS = """
SELECT * REPLACE (
    lower(tipo_documento) AS tipo_documento,
    coalesce(MAP {'açtiva': 'Activa', 'inativa': 'Inactiva'}[lower(estado_tarjeta)],
             estado_tarjeta) AS estado_tarjeta)
FROM clientes
"""

CLEAN_TRANSACTIONS = f"""
SELECT * EXCLUDE (day),
       CASE WHEN id_transaccion IS NULL THEN 'no_id'
            WHEN identificacion IS NULL THEN 'no_customer'
            WHEN day IS NULL THEN 'bad_date'
            WHEN count(day) FILTER (identificacion IS NOT NULL)
                 OVER (PARTITION BY id_transaccion) > 1 THEN 'conflict'
            ELSE 'clean' END AS outcome
FROM (SELECT *, {day("fecha_transaccion")} AS day, count(*) AS copies
      FROM transacciones
      GROUP BY ALL)
"""
