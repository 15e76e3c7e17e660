"""DuckDB SQL fragments shared by the reference queries of several jobs.

The reference queries favor clarity over performance, using full joins and dense grids. They
define the expected output of each job and are intended for small datasets only.
"""


def union_all_sql(*queries: str) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


def day(column: str) -> str:
    """Build SQL that parses a date or timestamp string to a date, or NULL unless it round-trips."""
    parsed = f"try_strptime({column}, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S'])"
    formatted = (
        f"strftime({parsed}, '%Y-%m-%d'), strftime({parsed}, '%Y-%m-%d %H:%M:%S')"
    )
    return f"CASE WHEN {column} IN ({formatted}) AND year({parsed}) > 0 THEN {parsed}::DATE END"


def band_sql(amount: str) -> str:
    """Build SQL that labels an amount's band by the number of thresholds it meets or exceeds."""
    return (
        f"'N' || len([e FOR e IN [300000, 1000000, 3000000, 5000000] IF e <= {amount}])"
    )


PURCHASES_CTE = f"""
purchases AS (
    SELECT t.*, {day("fecha_transaccion")} AS day,
           (SELECT min(c.nombre_categoria) FROM categorias_consumo c
            WHERE c.codigo_categoria = t.codigo_categoria) AS nombre_categoria
    FROM transacciones t
    WHERE identificacion IS NOT NULL AND id_transaccion IS NOT NULL
),
bought AS (SELECT * FROM purchases WHERE nombre_categoria IS NOT NULL)"""

BALANCES_CTE = f"""
balances AS (SELECT identificacion, {day("corte_mes")} AS day, saldo FROM rachas),
calendar AS (SELECT DISTINCT day FROM balances WHERE day IS NOT NULL),
lives AS (
    SELECT identificacion, min(day) AS first_day, max(exit_day) AS exit_day
    FROM (SELECT identificacion, day FROM balances
          UNION ALL BY NAME
          SELECT identificacion, {day("fecha_retiro")} AS exit_day FROM retiros)
    WHERE identificacion IS NOT NULL
    GROUP BY ALL
)"""


def build_history_ctes(end_date: str = "coalesce(exit_day, DATE 'infinity')") -> str:
    """Build the per-customer ``history``, ``runs`` and ``streaks`` (longest run) CTEs."""
    return f"""{BALANCES_CTE},
banded AS (
    SELECT l.identificacion, c.day, max(b.saldo) AS saldo, count(b.day) > 0 AS observed,
           {band_sql("max(b.saldo)")} AS nivel
    FROM lives l
    JOIN calendar c ON c.day BETWEEN first_day AND {end_date}
    LEFT JOIN balances b ON b.identificacion = l.identificacion AND b.day = c.day
    GROUP BY l.identificacion, c.day
),
history AS (
    SELECT *, lag(nivel) OVER own AS previous_band, row_number() OVER own AS period_number,
           lead(day) OVER own IS NULL AS is_last,
           day = (SELECT max(day) FROM calendar) AS is_current,
           row_number() OVER own
               - row_number() OVER (PARTITION BY identificacion, nivel ORDER BY day) AS island
    FROM banded
    WINDOW own AS (PARTITION BY identificacion ORDER BY day)
),
runs AS (
    SELECT identificacion, count(*) AS racha, min(day) AS fecha_inicio, max(day) AS fecha_fin, nivel
    FROM history
    GROUP BY identificacion, nivel, island
),
streaks AS (
    SELECT DISTINCT ON (identificacion) * FROM runs ORDER BY racha DESC, fecha_fin DESC
)"""
