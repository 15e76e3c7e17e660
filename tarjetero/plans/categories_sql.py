"""DuckDB reference queries for the spending category jobs."""

from tarjetero.plans.inputs_sql import PURCHASES_CTE, day, build_history_ctes

_MOST_BOUGHT = "cantidad_compras DESC, maxima_fecha_transaccion DESC NULLS LAST"


def _purchase_detail_sql(period: str = "true") -> str:
    return f"""
    SELECT nombre, identificacion, lower(tipo_documento) AS tipo_documento,
           day AS fecha_transaccion, id_transaccion, valor_compra, nombre_categoria, ciudad
    FROM clientes
    LEFT JOIN (SELECT *, {day("fecha_transaccion")} AS day
               FROM transacciones LEFT JOIN categorias_consumo USING (codigo_categoria)
               WHERE {period}) USING (identificacion)"""


def _ranks(rank_filter: str, period: str = "true") -> str:
    return f"""
    SELECT *, row_number() OVER (
               PARTITION BY identificacion, tipo_documento
               ORDER BY {_MOST_BOUGHT}, nombre_categoria NULLS LAST, nombre NULLS LAST) AS ranking
    FROM (SELECT nombre, identificacion, tipo_documento, nombre_categoria,
                 count(id_transaccion) AS cantidad_compras,
                 max(fecha_transaccion) AS maxima_fecha_transaccion
          FROM ({_purchase_detail_sql(period)})
          GROUP BY ALL)
    QUALIFY {rank_filter}"""


def favorite_category_sql(keys: str, source: str = "bought") -> str:
    """Build a query for each group's favorite category and its purchase count."""
    return f"""
    SELECT DISTINCT ON ({keys}) {keys}, nombre_categoria, count(*) AS cantidad_compras
    FROM {source}
    GROUP BY {keys}, nombre_categoria
    ORDER BY count(*) DESC, max(day) DESC NULLS LAST, nombre_categoria"""


_BY_MONTH = """
(SELECT *, date_trunc('month', day)::DATE AS month_start FROM bought WHERE day IS NOT NULL)"""
_MONTHLY = f"{PURCHASES_CTE}, monthly AS ({favorite_category_sql('identificacion, month_start', _BY_MONTH)})"

TOP_CATEGORIES = _ranks("ranking <= 2")

TOP_CATEGORIES_DATE_RANGE = _ranks(
    "ranking <= 2", "day BETWEEN '2022-12-05' AND '2024-12-25'"
)

CATEGORY_AT_RANK = _ranks("ranking = 2")

CATEGORIES_FROM_RANK = _ranks("ranking >= 2")

CUSTOMER_PURCHASE_DETAIL = _purchase_detail_sql()

JOIN_INFLATION = f"""
SELECT identificacion,
       (SELECT count(*) FROM clientes c WHERE c.identificacion = d.identificacion) AS customer_rows,
       (SELECT count(id_transaccion) FROM transacciones t
        WHERE t.identificacion = d.identificacion) AS purchases,
       counted
FROM (SELECT identificacion, count(id_transaccion) AS counted FROM ({_purchase_detail_sql()}) GROUP BY ALL) d
WHERE counted > purchases
"""

RANKING_TIES = f"""
WITH ranked AS (
    SELECT *, (identificacion, tipo_documento, cantidad_compras, maxima_fecha_transaccion) AS score
    FROM ({_ranks("true")})
)
SELECT a.identificacion, a.tipo_documento, a.cantidad_compras, a.maxima_fecha_transaccion,
       a.nombre_categoria AS kept_category, b.nombre_categoria AS dropped_category
FROM ranked a JOIN ranked b ON a.score IS NOT DISTINCT FROM b.score
WHERE a.ranking = 2 AND b.ranking > 2 AND kept_category IS DISTINCT FROM dropped_category
QUALIFY row_number() OVER (PARTITION BY a.score ORDER BY b.ranking) = 1
"""

TOP_CATEGORIES_COUNTED_ONCE = f"""
WITH {PURCHASES_CTE}
SELECT *, row_number() OVER (PARTITION BY identificacion, tipo_documento
                             ORDER BY {_MOST_BOUGHT}, nombre_categoria) AS ranking
FROM (SELECT identificacion, lower(tipo_documento) AS tipo_documento, nombre_categoria,
             count(DISTINCT id_transaccion) AS cantidad_compras,
             max(day) AS maxima_fecha_transaccion
      FROM clientes JOIN bought USING (identificacion)
      GROUP BY ALL)
QUALIFY ranking <= 2
"""

TOP_CATEGORIES_BY_SPEND = f"""
WITH {PURCHASES_CTE}
SELECT *, total_value / sum(total_value) OVER (PARTITION BY identificacion) AS share,
       row_number() OVER (PARTITION BY identificacion
                          ORDER BY total_value DESC, nombre_categoria) AS ranking
FROM (SELECT identificacion, nombre_categoria, sum(valor_compra) AS total_value,
             count(*) AS cantidad_compras
      FROM bought
      WHERE valor_compra > 0
      GROUP BY ALL)
QUALIFY ranking <= 2
"""

TOP_CATEGORIES_BY_CITY = f"""
WITH {PURCHASES_CTE}
SELECT *, row_number() OVER (PARTITION BY departamento, ciudad
                             ORDER BY {_MOST_BOUGHT}, nombre_categoria) AS ranking
FROM (SELECT departamento, ciudad, c.nombre_categoria, count(*) AS cantidad_compras,
             count(DISTINCT identificacion) AS customers, max(day) AS maxima_fecha_transaccion
      FROM purchases JOIN (SELECT DISTINCT * FROM categorias_consumo) c USING (codigo_categoria)
      WHERE ciudad IS NOT NULL AND c.nombre_categoria IS NOT NULL
      GROUP BY ALL)
QUALIFY ranking <= 2
"""

TOP_CATEGORIES_BY_BAND = f"""
WITH {PURCHASES_CTE}, {build_history_ctes()}
SELECT nivel, nombre_categoria, count(*) AS cantidad_compras,
       row_number() OVER (PARTITION BY nivel ORDER BY count(*) DESC, nombre_categoria) AS ranking
FROM (SELECT identificacion, nombre_categoria,
             (SELECT max(c.day) FROM calendar c WHERE c.day <= b.day) AS day
      FROM bought b)
JOIN history USING (identificacion, day)
GROUP BY nivel, nombre_categoria
QUALIFY ranking <= 2
"""

TOP_CUSTOMERS_PER_CATEGORY = f"""
WITH {PURCHASES_CTE}
SELECT *, row_number() OVER (PARTITION BY nombre_categoria
                             ORDER BY {_MOST_BOUGHT}, identificacion) AS ranking
FROM (SELECT nombre_categoria, identificacion, count(*) AS cantidad_compras,
             max(day) AS maxima_fecha_transaccion
      FROM bought
      GROUP BY ALL)
QUALIFY ranking <= 10
"""

FAVORITE_CATEGORIES_BY_CLASS = f"""
WITH {PURCHASES_CTE}
SELECT *, customers / sum(customers) OVER (PARTITION BY clasificacion, tipo_tarjeta) AS share
FROM (SELECT clasificacion, tipo_tarjeta, nombre_categoria,
             count(DISTINCT identificacion) AS customers
      FROM clientes LEFT JOIN ({favorite_category_sql("identificacion")}) USING (identificacion)
      WHERE identificacion IS NOT NULL
      GROUP BY ALL)
"""

MONTHLY_FAVORITE_CATEGORY = f"""
WITH {_MONTHLY}
SELECT *, lag(nombre_categoria) OVER (PARTITION BY identificacion
                                      ORDER BY month_start) AS previous_category
FROM monthly
"""

FAVORITE_CATEGORY_STREAK = f"""
WITH {_MONTHLY}
SELECT DISTINCT ON (identificacion) identificacion, count(*) AS racha,
       min(month_start) AS fecha_inicio, max(month_start) AS fecha_fin, nombre_categoria
FROM (SELECT *, 12 * year(month_start) + month(month_start) - row_number() OVER (
                    PARTITION BY identificacion, nombre_categoria ORDER BY month_start) AS island
      FROM monthly)
GROUP BY identificacion, nombre_categoria, island
ORDER BY racha DESC, fecha_fin DESC
"""

PURCHASE_DAY_STREAK = f"""
WITH {PURCHASES_CTE},
days AS (
    SELECT *, day - (row_number() OVER own)::INT AS island, day - lag(day) OVER own - 1 AS pause
    FROM (SELECT DISTINCT identificacion, day FROM purchases WHERE day IS NOT NULL)
    WINDOW own AS (PARTITION BY identificacion ORDER BY day)
)
SELECT DISTINCT ON (identificacion) identificacion, count(*) AS racha,
       min(day) AS fecha_inicio, max(day) AS fecha_fin,
       (sum(count(*)) OVER own)::BIGINT AS active_days,
       coalesce(max(max(pause)) OVER own, 0) AS longest_pause
FROM days
GROUP BY identificacion, island
WINDOW own AS (PARTITION BY identificacion)
ORDER BY racha DESC, fecha_fin DESC
"""
