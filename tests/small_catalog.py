"""A small hand-made catalogue with the accents, particles and clashes the rules care about.

Names and titles are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from estante.sources import schemas


def _ts(day: int) -> dt.datetime:
    return dt.datetime(2024, 1, day, 12, 0, 0)


AUTHORS = [
    (1, _ts(1), "Gabriel", "García Márquez", 1, "garcia-marquez-gabriel"),
    (2, _ts(1), "", "Homero", 1, "homero-"),
    (3, _ts(1), "Ana", "Muñoz", 1, "munoz-ana"),
    (4, _ts(1), "Óscar", "de la Cruz", 1, "de-la-cruz-oscar"),
    (5, _ts(1), "Inés", "Zapata", 1, "zapata-ines"),
]
PUBLISHERS = [
    (1, _ts(1), "Ediciones Ñandú", 1, "ediciones-nandu"),
    (2, _ts(1), "Ediciones Nandu", 1, "ediciones-nandu-1"),
    (3, _ts(1), "Fondo & Cía.", 1, "fondo-cia-"),
]
BOOKS = [
    (1, _ts(1), "Historia de la guerra", "La guerra", 1967, ["historia", "ensayo"], 1, 1, 1,
     "garcia-marquez-gabriel-la-guerra", "Garcia_Marquez_Gabriel-La_guerra", None, None, None, None, None, True),
    (2, _ts(2), "Historias de las guerras", "La Guerra", 1985, ["historia"], 1, 1, 1,
     "garcia-marquez-gabriel-la-guerra-1", "Garcia_Marquez_Gabriel-La_Guerra", None, None, None, None, 4, True),
    (3, _ts(3), "La Ilíada", "Ilíada", 1999, ["poesía", "clásico"], 1, 2, 2, "homero--iliada", "Homero-Iliada",
     None, None, None, None, None, True),
    (4, _ts(4), "¿Libros para niños?", "¿Libros?", 2020, ["ensayo"], 1, 3, 2, "munoz-ana--libros-",
     "Munoz_Ana-Libros", None, None, None, None, 3, True),
    (5, _ts(5), "El libro del mundo", "Mundo", 2020, ["ensayo", "historia", "arte"], 1, 3, 1, "munoz-ana-mundo",
     "Munoz_Ana-Mundo", None, None, None, None, 1, True),
]


def write_catalog(spark, extra: dict | None = None) -> str:
    """Write the small catalogue (and any extra tables) as Parquet; return the folder."""
    root = tempfile.mkdtemp(prefix="estante-small-")
    tables = {
        "authors": AUTHORS, "publishers": PUBLISHERS, "books": BOOKS,
        "users": [], "tokens": [], "permissions": [(1, "books:read"), (2, "books:write")],
        "users_permissions": [], "requests": [], "change_feed": [], "asset_files": [],
    }
    tables.update(extra or {})
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).coalesce(1).write.parquet(
            os.path.join(root, f"{name}.parquet"))
    return root
