"""DuckDB reference queries for the customer-level jobs."""

from tarjetero.plans.categories_sql import favorite_category_sql
from tarjetero.plans.inputs_sql import BALANCES_CTE, PURCHASES_CTE, build_history_ctes

CUSTOMER_SUMMARY = f"""
WITH {PURCHASES_CTE}, {build_history_ctes()}
SELECT identificacion,
       (SELECT count(*) FROM purchases p WHERE p.identificacion = c.identificacion) AS purchases,
       nombre_categoria, coalesce(cantidad_compras, 0) AS cantidad_compras,
       racha, fecha_inicio, fecha_fin, nivel
FROM (SELECT DISTINCT identificacion FROM clientes WHERE identificacion IS NOT NULL) c
LEFT JOIN ({favorite_category_sql("identificacion")}) USING (identificacion)
LEFT JOIN streaks USING (identificacion)
"""

ACTIVITY_AFTER_EXIT = f"""
WITH {PURCHASES_CTE}, {BALANCES_CTE},
late_purchases AS (
    SELECT identificacion, exit_day, count(*) AS n, sum(valor_compra) AS total, max(day) AS day
    FROM purchases JOIN lives USING (identificacion) WHERE day > exit_day GROUP BY ALL
),
late_balances AS (
    SELECT identificacion, exit_day, count(DISTINCT day) AS n, max(day) AS day
    FROM balances JOIN lives USING (identificacion) WHERE day > exit_day GROUP BY ALL
)
SELECT identificacion, exit_day AS fecha_retiro, coalesce(p.n, 0) AS purchases,
       coalesce(total, 0)::DECIMAL(38,5) AS total_value, coalesce(b.n, 0) AS balance_periods,
       greatest(p.day, b.day) AS last_activity
FROM late_purchases p FULL JOIN late_balances b USING (identificacion, exit_day)
"""

LINKED_IDENTITY_GROUPS = """
WITH RECURSIVE named AS (
    SELECT identificacion,
           nullif(trim(regexp_replace(lower(nombre), ' +', ' ', 'g'), ' '), '') AS name
    FROM clientes
    WHERE identificacion IS NOT NULL
),
reached AS (
    SELECT identificacion, identificacion AS other FROM named
    UNION
    SELECT r.identificacion, b.identificacion
    FROM reached r JOIN named a ON a.identificacion = r.other JOIN named b USING (name)
)
SELECT identificacion, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY ALL
"""
