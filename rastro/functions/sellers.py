"""Seller keys of free-text names.

The same seller appears as 'Monmonxa', 'MONMONXA COMERCIO LTDA ', or under a sister company's name. The configured
aliases (a few rows for each seller, kept by hand) map text fragments to sellers: a name belongs to the first
alias, by priority, that occurs in it in any letter case. The aliases travel inside the query as one constant array,
whatever their number, so a lookup needs neither a join nor a shuffle and a frequent name is no hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALIAS_TYPE = "array<struct<alias:string,seller_key:string,display_name:string>>"


class SellerAliases:
    """Lookups in the ``seller_aliases`` table (alias_id, seller_key, display_name, alias, priority)."""

    def __init__(self, aliases: DataFrame):
        self._rows = (aliases.orderBy("priority", "alias_id")
                      .select(F.upper("alias").alias("alias"), "seller_key", "display_name").collect())
        self._known = F.array(*[F.struct(*[F.lit(row[c]).alias(c) for c in ("alias", "seller_key", "display_name")])
                                for row in self._rows]).cast(ALIAS_TYPE)

    def attach(self, df: DataFrame, name_col: str, out: str = "seller") -> DataFrame:
        """``df`` with the seller key of ``name_col``; null when no alias occurs in the name."""
        name = F.array(F.upper(F.col(name_col).cast("string")))
        found = F.transform(name, lambda text: F.get(
            F.filter(self._known, lambda known: text.contains(known["alias"])), F.lit(0))["seller_key"])
        return df.withColumn(out, F.get(found, F.lit(0)))

    def attach_display(self, df: DataFrame, key_col: str, out: str) -> DataFrame:
        """``df`` with the display name of a seller key, as its first alias has it."""
        key = F.col(key_col)
        return df.withColumn(out, F.get(F.filter(self._known, lambda known: known["seller_key"] == key),
                                        F.lit(0))["display_name"])

    def first_display_name(self) -> str | None:
        """Display name of the first seller, the default of the alert screen."""
        return self._rows[0]["display_name"] if self._rows else None
