"""DuckDB reference queries for the DataFrame load jobs."""

from tarjetero.plans.deliveries_sql import TYPED_CELLS
from tarjetero.schemas import get_column_names


def _stored_text_sql(name: str) -> str:
    return f"""
    CASE (SELECT data_type FROM types WHERE column_name = '{name}')
         WHEN 'STRING' THEN replace({name}, '|', ' ')
         WHEN 'BIGINT' THEN try_cast({name} AS BIGINT)::VARCHAR
         ELSE try_cast({name} AS DECIMAL(20,5))::VARCHAR END AS {name}"""


LOAD_TEXT_FRAME = f"""
WITH {TYPED_CELLS}
SELECT {", ".join(map(_stored_text_sql, get_column_names("extractos")))}
FROM extractos
"""

LOAD_TYPED_FRAME = """
SELECT identificacion, tarjetas::BIGINT AS tarjetas, dias_mora::BIGINT AS dias_mora,
       try_cast(cupo_total::VARCHAR AS DECIMAL(20,5)) AS cupo_total,
       try_cast(uso::VARCHAR AS DECIMAL(20,5)) AS uso,
       bloqueada::VARCHAR AS bloqueada, replace(producto, '|', ' ') AS producto,
       replace(codigo_oficina, '|', ' ') AS codigo_oficina, actualizado::DATE AS actualizado
FROM cupos c
WHERE len([x FOR x IN [c.cupo_total, c.uso] IF NOT isnan(x) AND abs(x) >= 1e15]) = 0
"""

LOAD_SHARDED_MERGE = f"""
WITH {TYPED_CELLS}
SELECT column_name, data_type, (SELECT count(*) FROM extractos) AS row_count,
       count(value) AS non_null,
       sum(coalesce(whole::DECIMAL(38,5), amount)) FILTER (NOT is_text) AS total,
       (sum(coalesce(length(value), 0)) FILTER (is_text))::BIGINT AS characters
FROM typed
GROUP BY column_name, data_type
"""

_CUSTOMER_COLUMNS = (
    column if column == "identificacion" else f"replace({column}, '|', ' ') AS {column}"
    for column in get_column_names("clientes")
)

LOAD_REMOTE_WAREHOUSE = f"SELECT {', '.join(_CUSTOMER_COLUMNS)} FROM clientes"
