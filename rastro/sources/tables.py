"""Readers for the input tables.

Every table is one Parquet dataset named after the table inside a base folder.
Reading through these helpers keeps the scans lazy, so Catalyst prunes columns
and pushes filters into the Parquet reader for each query.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "manifest_lines"
MANIFEST_MIRROR = "manifest_mirror"
TRACKING = "air_tracking"
SHEET = "sheet_rows"
CARRIER_DOCS = "carrier_docs"
SELLER_INVOICES = "seller_invoices"
PORTAL_COLLECTIONS = "portal_collections"
PORTAL_COMMANDS = "portal_commands"
CANCEL_COMMANDS = "cancel_commands"
SYNC_RUNS = "sync_runs"
SELLER_ALIASES = "seller_aliases"
CARRIER_RULES = "carrier_rules"

# The 27 columns of a manifest line, in feed order.
MANIFEST_COLUMNS = [
    "pedido_compra", "centro", "pedido", "ordem", "nf", "fornecedor", "n_fornecedor",
    "dt_pedido", "dt_liberacao", "dt_faturamento", "dt_entrega", "no_prazo",
    "centro_expedicao", "cidade", "bairro", "zona", "uf", "documento_compras",
    "numero_documento_nove_posicoes", "origem", "nome_forn", "nota_fiscal_explode",
    "data_coleta", "emissao", "emissao_cte", "data_embarque", "data_entrega",
]


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazy Parquet scan of one table under ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_manifest(spark: SparkSession, base_dir: str, name: str = MANIFEST) -> DataFrame:
    """Manifest lines with their columns in feed order (names lower-cased)."""
    df = read_table(spark, base_dir, name)
    df = df.toDF(*[c.lower() for c in df.columns])
    return df.select(*MANIFEST_COLUMNS)
