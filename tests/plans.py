"""Reading physical plans."""

from __future__ import annotations

import re
from contextlib import redirect_stdout
from io import StringIO

from pyspark.sql import DataFrame


def get_physical_plan(rows: DataFrame) -> str:
    """The physical plan without column numbers."""
    with redirect_stdout(StringIO()) as text:
        rows.explain()
    return re.sub(r"#\d+L?", "", text.getvalue())


def get_shuffle_keys(rows: DataFrame) -> list[str]:
    """The keys of each shuffle, from the last to the first."""
    return re.findall(
        r"Exchange hashpartitioning\((.*), \d+\)", get_physical_plan(rows)
    )
