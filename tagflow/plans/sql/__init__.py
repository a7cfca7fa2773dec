"""DuckDB SQL stating what each job returns, kept beside the jobs as their
independent check.  Each file reads the stored tables as views named after
them.  ``{tag_products}`` in a file stands for the table expressions of
``_tag_products.sql``, which end in ``res``: every tag with its product code.
The name of a job in braces stands for that job's SQL."""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)


def names() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))


def load(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    return re.sub(r"\{([a-z_]+)\}", lambda m: load("_tag_products" if m[1] == "tag_products" else m[1]).strip(), text)
