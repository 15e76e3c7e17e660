"""Schemas of the card issuer's tables.

Only the two raw file tables have a primary key. The others may contain nulls in any column,
duplicate rows and orphaned foreign keys. Dates are stored as strings and parsed by the jobs.
"""

CUSTOMER_ID = "identificacion"

SCHEMAS = {
    "clientes": (
        "nombre STRING, identificacion BIGINT, tipo_documento STRING, clasificacion STRING, "
        "tipo_tarjeta STRING, fecha_apertura_tarjeta STRING, estado_tarjeta STRING"
    ),
    "transacciones": (
        "identificacion BIGINT, id_transaccion BIGINT, fecha_transaccion STRING, "
        "codigo_categoria BIGINT, estado STRING, valor_compra DECIMAL(20,5)"
    ),
    "categorias_consumo": (
        "codigo_categoria BIGINT, nombre_categoria STRING, ciudad STRING, departamento STRING"
    ),
    "rachas": "identificacion BIGINT, corte_mes STRING, saldo DECIMAL(20,5)",
    "retiros": "identificacion BIGINT, fecha_retiro STRING",
    "extractos": (
        "identificacion STRING, numero_producto STRING, referencia_pago STRING, "
        "codigo_oficina STRING, anio STRING, fecha_corte STRING, cuotas STRING, "
        "tasa_interes STRING, pago_minimo STRING, cupo_maximo STRING, millas STRING, "
        "observacion STRING, reservado STRING"
    ),
    "cupos": (
        "identificacion BIGINT, tarjetas SMALLINT, dias_mora INT, cupo_total DOUBLE, uso DOUBLE, "
        "bloqueada BOOLEAN, producto STRING, codigo_oficina STRING, actualizado TIMESTAMP_NTZ"
    ),
    "archivos_csv": "archivo_id BIGINT, nombre_archivo STRING, contenido BINARY",
    "libros_xlsx": "libro_id BIGINT, nombre_archivo STRING, contenido BINARY",
}

WAREHOUSE_TABLES = (
    "clientes",
    "transacciones",
    "categorias_consumo",
    "rachas",
    "retiros",
)

# Columns of a card statement file, after its headers are normalised.
STATEMENT_COLUMNS = (
    "identificacion",
    "numero_producto",
    "referencia_pago",
    "codigo_oficina",
    "anio",
    "fecha_corte",
    "cuotas",
    "procentaje_interes",
    "pago_minimo",
    "cupo_maximo",
    "millas",
    "observacion",
    "reservado",
)

# Maps each branch workbook sheet to the warehouse table with the same columns.
SHEET_TABLES = {
    "Clientes": "clientes",
    "Transacciones": "transacciones",
    "Saldos": "rachas",
    "Retiros": "retiros",
}


def get_column_names(table: str) -> list[str]:
    """Return a table's column names in schema order."""
    return [field.split()[0] for field in SCHEMAS[table].split(", ")]
