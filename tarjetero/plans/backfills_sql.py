"""DuckDB reference queries for the incremental and streaming jobs, run over the full tables.

The streaming ranking and streak jobs match ``TOP_CATEGORIES`` and ``LONGEST_STREAK``.
"""

from tarjetero.plans.inputs_sql import PURCHASES_CTE, day, build_history_ctes

PURCHASE_COUNTS_BY_CODE = f"""
WITH {PURCHASES_CTE}
SELECT identificacion, codigo_categoria, count(*) AS cantidad_compras,
       max(day) AS maxima_fecha_transaccion
FROM purchases
GROUP BY ALL
"""

LONGEST_AND_LAST_STREAKS = f"""
WITH {build_history_ctes()}
SELECT *
FROM streaks
JOIN (SELECT identificacion, arg_max(nivel, fecha_fin) AS last_band,
             arg_max(racha, fecha_fin) AS last_length
      FROM runs
      GROUP BY ALL) USING (identificacion)
"""

DISTINCT_TRANSACTIONS = f"""
SELECT * REPLACE ({day("fecha_transaccion")} AS fecha_transaccion,
                  replace(estado, '|', ' ') AS estado)
FROM (SELECT DISTINCT * FROM transacciones)
"""

_MAX_DATE = "DATE 'infinity'"

BANDED_BALANCES = f"""
WITH {build_history_ctes(_MAX_DATE)}
SELECT identificacion, day AS corte_mes, saldo, nivel FROM banded WHERE observed
"""

MONTHLY_TRANSACTION_AUDIT = f"""
SELECT date_trunc('month', {day("fecha_transaccion")})::DATE AS month_start, estado,
       count(*) AS row_count,
       count(*) - count(identificacion) AS null_customers,
       count(*) - count(id_transaccion) AS null_ids,
       count(*) - count(codigo_categoria) AS null_codes,
       count(*) - count(valor_compra) AS null_values,
       min(valor_compra) AS min_value, max(valor_compra) AS max_value
FROM transacciones
GROUP BY ALL
"""
