"""Copies of the exports with invented people in them, to test another system without personal data.

Every substitute follows from a keyed hash (HMAC-SHA-256) of the cleaned value, so equal keys
give equal copies in every run, and without the key nobody can try out values to find an
original. The key reaches the tasks as data, so it doesn't stand in query plans or event logs.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from benefactor.functions.email import normalize_email
from benefactor.functions.text import clean_text
from benefactor.sources.storage import fresh_dir
from benefactor.sources.tables import read_table, table_path

EXPORTS = ("constituents", "constituent_emails", "constituent_addresses", "donations")

# Invented names for people, companies and streets.
FIRST_NAMES = (
    "Adela", "Anselm", "Briony", "Caspar", "Clemency", "Corin", "Delphine", "Edmund", "Elowen", "Fabian", "Flora", "Gideon",
    "Hester", "Ivo", "Junia", "Kester", "Leonie", "Lucan", "Maren", "Nestor", "Odette", "Piers", "Rosalind", "Silvan",
    "Tamsin", "Ulric", "Verity", "Wilfred", "Xenia", "Yorick", "Zelda",
)
LAST_NAMES = (
    "Ambleside", "Barrowby", "Colbridge", "Dunmere", "Eastlake", "Fernhollow", "Garstone", "Harkwell", "Inglethorpe", "Jessamy",
    "Kelderman", "Larkfield", "Marwick", "Netherby", "Oakhanger", "Penhallow", "Quillfeather", "Ravensden", "Silverdale",
    "Thistlewood", "Underhay", "Vennacott", "Wychbold", "Yarrowdale",
)
COMPANY_KINDS = ("Bakery", "Books", "Carpentry", "Designs", "Foundry", "Gardens", "Logistics", "Partners", "Printing", "Trading")
STREET_KINDS = ("Avenue", "Lane", "Road", "Street", "Way")

_BLOCK = 64


class Pseudonyms:
    """Substitutes for text columns under one secret ``key`` of 16 to 64 bytes."""

    def __init__(self, spark: SparkSession, key: bytes):
        if not 16 <= len(key) <= _BLOCK:
            raise ValueError("the key must have 16 to 64 bytes")
        padded = key.ljust(_BLOCK, b"\0")
        pads = [bytearray(b ^ pad for b in padded) for pad in (0x36, 0x5C)]
        keys = spark.createDataFrame([tuple(pads)], "inner_key binary, outer_key binary")
        self._inner, self._outer = keys.select("inner_key").scalar(), keys.select("outer_key").scalar()

    def digest(self, kind: str, *parts: Column) -> Column:
        """64 hexadecimal digits of the keyed hash; a missing part counts as empty."""
        text = F.concat_ws("\u0001", F.lit(kind), *[F.coalesce(p, F.lit("")) for p in parts])
        inner = F.unhex(F.sha2(F.concat(self._inner, F.encode(text, "UTF-8")), 256))
        return F.sha2(F.concat(self._outer, inner), 256)

    def person_id(self, patron_id: Column) -> Column:
        """'X' and 96 bits of the hash: equal for equal IDs only, and unlike any legacy ID."""
        value = clean_text(patron_id)
        return F.when(value.isNotNull(), F.concat(F.lit("X"), F.upper(F.left(self.digest("id", value), F.lit(24)))))

    def email(self, email: Column) -> Column:
        """An address that can't receive mail, valid exactly where the original is."""
        value = F.lower(clean_text(email))
        name = F.left(self.digest("email", value), F.lit(24))
        valid = normalize_email(email).isNotNull()
        return F.when(value.isNotNull(), F.concat(name, F.when(valid, "@donor.invalid").otherwise(" at donor.invalid")))

    def _invented(self, original: Column, digest: Column, *lists: tuple[str, ...]) -> Column:
        """One word of each list; never the original itself, whatever its case."""

        def words(shift: int) -> Column:
            chosen = []
            for i, options in enumerate(lists):
                number = F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") + F.lit(shift)
                chosen.append(F.get(F.array(*[F.lit(o) for o in options]), (number % len(options)).cast("int")))
            return F.concat_ws(" ", *chosen)

        value = clean_text(original)
        return F.when(value.isNotNull(), F.when(F.lower(words(0)) == F.lower(value), words(1)).otherwise(words(0)))

    def replace(self, export: DataFrame) -> DataFrame:
        """The export with substitutes for IDs, names, companies, addresses and streets.

        Missing values become null, and all other columns stay as they are. A name depends on
        the ID too, so common names can't be told by their frequency. Streets don't, so
        people at one address stay together.
        """
        who = clean_text("patron_id")
        named = {"first_name": (FIRST_NAMES,), "last_name": (LAST_NAMES,), "company": (LAST_NAMES, COMPANY_KINDS)}
        new = {"patron_id": self.person_id(F.col("patron_id"))}
        for c in ("email", "primary_email"):
            new[c] = self.email(F.col(c))
        for c, lists in named.items():
            new[c] = self._invented(F.col(c), F.col(f"_{c}"), *lists)
        digests = {f"_{c}": self.digest(c, who, F.lower(clean_text(c))) for c in named if c in export.columns}
        if "street" in export.columns:
            digests["_street"] = self.digest("street", F.lower(clean_text("street")))
            number = F.conv(F.substring("_street", 17, 8), 16, 10).cast("long") % 9000 + 1000
            new["street"] = F.concat(number.cast("string"), F.lit(" "), self._invented(F.col("street"), F.col("_street"), LAST_NAMES, STREET_KINDS))
        return export.withColumns(digests).select(*[new[c].alias(c) if c in new else F.col(c) for c in export.columns])


def write_pseudonymized(spark: SparkSession, data_dir: str, folder: str, key: bytes) -> None:
    """Write a copy of each export to ``folder``, which then serves all jobs as their data folder."""
    pseudonyms = Pseudonyms(spark, key)
    for name in EXPORTS:
        pseudonyms.replace(read_table(spark, data_dir, name)).write.parquet(table_path(folder, name))


def pseudonymized_exports(spark: SparkSession, data_dir: str, folder: str | None = None, key: bytes | None = None) -> DataFrame:
    """The substitutes in every row of the copied exports.

    Without a ``key`` a new random one is used and forgotten, so no later copy will match this one.
    """
    folder = folder or fresh_dir(spark, "pseudonymized_exports")
    write_pseudonymized(spark, data_dir, folder, key or secrets.token_bytes(32))
    columns = ("patron_id", "first_name", "last_name", "company", "email", "street")
    result = None
    for name in EXPORTS:
        copy = spark.read.parquet(table_path(folder, name)).withColumnsRenamed({"primary_email": "email"})
        values = [F.col(c) if c in copy.columns else F.lit(None).cast("string").alias(c) for c in columns]
        rows = copy.select(F.lit(name).alias("table_name"), "source_row", *values)
        result = rows if result is None else result.unionByName(rows)
    return result
