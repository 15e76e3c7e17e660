"""DuckDB reference queries for the table maintenance jobs."""

from tarjetero.plans.inputs_sql import union_all_sql
from tarjetero.schemas import WAREHOUSE_TABLES

DESCRIBE_TABLES = union_all_sql(
    *(f"""SELECT '{table}' AS table_name, row_number() OVER () AS ordinal, column_name,
                   replace(column_type, 'VARCHAR', 'STRING') AS data_type
            FROM (DESCRIBE {table})""" for table in WAREHOUSE_TABLES)
)

RESET_AND_REPLACE_TABLE = """
SELECT step::BIGINT AS step, action, column_count IS NOT NULL AS table_exists,
       row_count::BIGINT AS row_count, column_count::BIGINT AS column_count
FROM (VALUES (1, 'truncate', NULL, NULL),
             (2, 'create', 0, 2),
             (3, 'append', (SELECT count(*) FROM retiros), 2),
             (4, 'truncate', 0, 2),
             (5, 'append', (SELECT count(*) FROM retiros), 2),
             (6, 'replace', (SELECT count(*) FROM rachas), 3),
             (7, 'drop', NULL, NULL),
             (8, 'create', 0, 2)) steps(step, action, row_count, column_count)
"""
