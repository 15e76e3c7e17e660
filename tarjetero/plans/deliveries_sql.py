"""DuckDB reference queries for type inference on the statements table."""

from tarjetero.plans.inputs_sql import union_all_sql
from tarjetero.schemas import get_column_names

_CELLS = union_all_sql(
    *(
        f"SELECT '{column}' AS column_name, {column} AS value FROM extractos UNION ALL "
        f"SELECT '{column}', NULL"
        for column in get_column_names("extractos")
    )
)

TYPED_CELLS = rf"""
cells AS (
    SELECT *, value SIMILAR TO ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *' AS is_number,
           CASE WHEN value SIMILAR TO ' *[+-]?[0-9]+ *' THEN try_cast(value AS BIGINT) END AS whole,
           CASE WHEN is_number THEN try_cast(value AS DECIMAL(20,5)) END AS amount
    FROM ({_CELLS})
),
types AS (
    SELECT column_name,
           CASE WHEN count(value) = 0 THEN 'STRING'
                WHEN bool_or(value LIKE '0%')
                     AND min(length(value)) >= 17 AND max(length(value)) <= 19 THEN 'STRING'
                WHEN count(whole) = count(value) THEN 'BIGINT'
                WHEN count(amount) = count(value) THEN 'DECIMAL(20,5)'
                ELSE 'STRING' END AS data_type
    FROM cells
    GROUP BY column_name
),
typed AS (SELECT *, data_type = 'STRING' AS is_text FROM cells JOIN types USING (column_name))"""

INFER_COLUMN_TYPES = f"""
WITH {TYPED_CELLS}
SELECT column_name, data_type, count(value) AS non_null,
       count(*) FILTER (NOT is_number) AS not_numeric,
       count(*) FILTER (is_number AND amount IS NULL) AS too_wide
FROM typed
GROUP BY ALL
"""

LOAD_VALUE_CHANGES = f"""
WITH {TYPED_CELLS}
SELECT column_name, data_type,
       count(*) FILTER (NOT is_text AND ltrim(value, ' +-') GLOB '0[0-9]*') AS zeros_lost,
       count(*) FILTER (NOT is_text AND try_cast(value AS DECIMAL(38,23)) <> amount) AS rounded,
       count(*) FILTER (is_text AND contains(value, '|')) AS pipes_replaced
FROM typed
GROUP BY ALL
"""
