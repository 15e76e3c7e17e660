"""DuckDB reference query for the band projection, the only estimation job with an exact result."""

from tarjetero.plans.inputs_sql import build_history_ctes

BAND_MIX_PROJECTION = f"""
WITH RECURSIVE {build_history_ctes()},
labels AS (SELECT 'N' || range AS nivel FROM range(5)),
chances AS (
    SELECT previous_band, nivel, count(*) / sum(count(*)) OVER (PARTITION BY previous_band) AS p
    FROM history
    WHERE previous_band IS NOT NULL
    GROUP BY previous_band, nivel
    UNION ALL
    SELECT nivel, nivel, (NOT EXISTS (FROM history WHERE previous_band = labels.nivel))::INT
    FROM labels
),
mix AS (
    SELECT 0::BIGINT AS step, nivel,
           (SELECT avg((h.nivel = labels.nivel)::INT) FROM history h WHERE is_current) AS share
    FROM labels
    UNION ALL
    SELECT step + 1, chances.nivel, sum(share * p)
    FROM mix JOIN chances ON previous_band = mix.nivel
    WHERE step < 12
    GROUP BY ALL
)
SELECT * FROM mix WHERE share IS NOT NULL
"""
