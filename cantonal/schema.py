"""Column names and types of the declaration data model.

A declaration is keyed by K = (year, month, sector, province, canton) and carries nine money
measures M. Amounts are exact decimals with cents; sums widen to decimal(28,2).
"""

from __future__ import annotations

from pyspark.sql import types as T

KEYS = ["year", "month", "sector", "province", "canton"]

MEASURES = [
    "sales_12",
    "sales_0",
    "exports",
    "purchases_12",
    "purchases_0",
    "imports",
    "purchases_rise",
    "total_purchases",
    "total_sales",
]

AMOUNT = T.DecimalType(18, 2)
AMOUNT_SUM = T.DecimalType(28, 2)

# Field names of a declaration message on the topic, paired with our column names, in table order.
WIRE_FIELDS = [
    ("CODIGO", "id"),
    ("ANIO", "year"),
    ("MES", "month"),
    ("CODIGO_SECTOR_N1", "sector"),
    ("PROVINCIA", "province"),
    ("CANTON", "canton"),
    ("VENTAS_NETAS_12", "sales_12"),
    ("VENTAS_NETAS_0", "sales_0"),
    ("EXPORTACIONES", "exports"),
    ("COMPRAS_NETAS_12", "purchases_12"),
    ("COMPRAS_NETAS_0", "purchases_0"),
    ("IMPORTACIONES", "imports"),
    ("COMPRAS_RISE", "purchases_rise"),
    ("TOTAL_COMPRAS", "total_purchases"),
    ("TOTAL_VENTAS", "total_sales"),
]

# Header line of the yearly CSV extracts: the five keys, then the nine measures in M order.
HISTORY_HEADER = [
    "AÑO",
    "MES",
    "CODIGO_SECTOR_N1",
    "PROVINCIA",
    "CANTON",
    "Ventas netas tarifa 12%",
    "Ventas netas tarifa 0%",
    "EXPORTACIONES",
    "Compras netas tarifa 12%",
    "Compras netas tarifa 0%",
    "IMPORTACIONES",
    "COMPRAS_RISE",
    "TOTAL_COMPRAS",
    "TOTAL_VENTAS",
]

DECLARATION_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(k, T.IntegerType()) for k in ("year", "month")]
    + [T.StructField(k, T.StringType()) for k in ("sector", "province", "canton")]
    + [T.StructField(m, AMOUNT) for m in MEASURES]
)

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

HISTORY_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]
)


def totals_columns() -> list[str]:
    """Key columns followed by the measures: the layout of every totals table."""
    return KEYS + MEASURES

# Columns of a stored table of totals.
TOTALS_SCHEMA = "year int, month int, sector string, province string, canton string, " + ", ".join(
    f"{m} {AMOUNT_SUM.simpleString()}" for m in MEASURES
)
