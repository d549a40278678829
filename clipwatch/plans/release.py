"""A public release of the cleaned tables in which no person, camera or site can be recognised.

Names are replaced by keyed hashes (HMAC-SHA256), so equal originals get equal new names in every table
without a lookup table that would have to be joined or kept safe.  Without the secret nobody can work out
a new name from its original, not even by trying all IDs.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipwatch.sources.staging import StageStore

RELEASE = "release"
#: What each replaced column names.
KINDS = {
    "Employee_ID": "employee",
    "Camera_Serial_Number": "camera",
    "HR_Location": "site",
    "Shift_Location": "site",
    "site": "site",
}
#: Block size of SHA-256 in bytes, and hex digits of a new name.
BLOCK, DIGITS = 64, 32


def new_name(original: Column, kind: str, secret: str) -> Column:
    """The new name of ``original``; null for null.  The same name is different for another ``kind``."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > BLOCK else key).ljust(BLOCK, b"\0")
    inner, outer = (F.lit(bytearray(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    message = F.encode(F.concat(F.lit(f"{kind}:"), original), "UTF-8")
    digest = F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, message), 256))), 256)
    return F.concat(F.lit(f"{kind}-"), F.substring(digest, 1, DIGITS))


def anonymized(table: DataFrame, secret: str) -> DataFrame:
    """``table`` with new names in all columns of ``KINDS``; other columns stay as they are."""
    return table.withColumns({c: new_name(F.col(c), KINDS[c], secret) for c in table.columns if c in KINDS})


def write_release(store: StageStore, tables: dict[str, DataFrame], secret: str) -> dict[str, DataFrame]:
    """Write the anonymised ``tables`` to a new run of ``store`` and return them as written.

    The secret is not written with them.  It can be derived from query plans, so event logs of the
    session are not for release.
    """
    if not secret:
        raise ValueError("a release needs a secret")
    run = store.new_run(RELEASE)
    written = {name: store.write(anonymized(table, secret), RELEASE, run, name) for name, table in tables.items()}
    store.commit(RELEASE, run, RELEASE)
    return written
