"""DuckDB reference queries for the balance jobs."""

from tarjetero.plans.inputs_sql import BALANCES_CTE, build_history_ctes

LONGEST_STREAK = f"WITH {build_history_ctes('exit_day')} SELECT * FROM streaks"

_UNTIL_MARCH_2023 = (
    "CASE WHEN exit_day > '2023-03-05' THEN DATE '2023-03-05' ELSE exit_day END"
)

LONGEST_STREAK_AS_OF = (
    f"WITH {build_history_ctes(_UNTIL_MARCH_2023)} SELECT * FROM streaks"
)

LONGEST_STREAK_WITH_ACTIVE = f"WITH {build_history_ctes()} SELECT * FROM streaks"

LONGEST_STREAK_PER_BAND = f"""
WITH {build_history_ctes()}
SELECT *, count(*) OVER band AS runs, (sum(racha) OVER band)::BIGINT AS periods
FROM runs
WINDOW band AS (PARTITION BY identificacion, nivel)
QUALIFY (racha, fecha_fin) = max((racha, fecha_fin)) OVER band
"""

CURRENT_STREAK = f"""
WITH {build_history_ctes()}
SELECT identificacion, nivel, fecha_inicio, racha,
       lag(nivel) OVER (PARTITION BY identificacion ORDER BY fecha_inicio) AS previous_band
FROM runs
QUALIFY fecha_fin = (SELECT max(day) FROM calendar)
"""

BAND_HISTORY = f"""
WITH {build_history_ctes("exit_day")}
SELECT identificacion, day AS corte_mes, nivel, observed, previous_band, period_number,
       (SELECT count(*) FROM runs r
        WHERE r.identificacion = h.identificacion AND r.fecha_fin < h.day) AS ranking_rachas
FROM history h
"""

BAND_RUNS = f"""
WITH {build_history_ctes("exit_day")}
SELECT identificacion,
       rank() OVER (PARTITION BY identificacion ORDER BY fecha_inicio) - 1 AS ranking_rachas,
       nivel, fecha_inicio AS min_corte_mes, fecha_fin AS max_corte_mes, racha AS conteo
FROM runs
"""

BALANCE_GAPS = f"""
WITH {build_history_ctes()}
SELECT identificacion, min(day) AS fecha_inicio, max(day) AS fecha_fin, count(*) AS periods,
       bool_or(is_last) AS reaches_end
FROM (SELECT *, sum(observed::INT) OVER (PARTITION BY identificacion ORDER BY day) AS seen
      FROM history)
WHERE NOT observed
GROUP BY identificacion, seen
"""

CUSTOMER_LIFETIMES = f"""
WITH {BALANCES_CTE}
SELECT identificacion, first_day AS first_period, exit_day AS fecha_retiro,
       CASE WHEN first_day <= exit_day THEN 'included'
            WHEN first_day > exit_day THEN 'early_exit'
            WHEN first_day IS NOT NULL THEN 'no_exit'
            ELSE 'no_balances' END AS status,
       (SELECT count(*) FROM calendar
        WHERE day BETWEEN first_day AND coalesce(exit_day, day)) AS periods
FROM lives
"""

BAND_MIX_BY_PERIOD = f"""
WITH {build_history_ctes()}
SELECT day AS corte_mes, nivel, count(*) AS customers, count(*) FILTER (NOT observed) AS filled,
       sum(coalesce(saldo, 0))::DECIMAL(38,5) AS total_balance,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM history
GROUP BY day, nivel
"""

BAND_TRANSITIONS = f"""
WITH {build_history_ctes()}
SELECT day AS corte_mes, previous_band AS from_band, nivel AS to_band, count(*) AS customers,
       count(*) / sum(count(*)) OVER (PARTITION BY day, previous_band) AS share
FROM history
WHERE period_number > 1
GROUP BY day, previous_band, nivel
"""

COHORT_RETENTION = f"""
WITH {BALANCES_CTE}
SELECT first_day AS cohort, day AS corte_mes, count(*) AS cohort_size,
       count(*) FILTER (exit_day IS NULL OR exit_day >= day) AS retained,
       retained / cohort_size AS share
FROM lives JOIN calendar ON day >= first_day
GROUP BY first_day, day
"""

EXIT_RATE_BY_STREAK = f"""
WITH {build_history_ctes()}
SELECT nivel, racha, count(*) AS observations, count(*) FILTER (is_last) AS exits,
       exits / observations AS exit_rate
FROM (SELECT *, rank() OVER (PARTITION BY identificacion, nivel, island ORDER BY day) AS racha
      FROM history)
WHERE NOT is_current
GROUP BY nivel, racha
"""
