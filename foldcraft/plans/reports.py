"""Job progress reporting through the ``foldcraft`` logger."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

MAX_SHOWN_ROWS = 100

log = logging.getLogger("foldcraft")


def show(title: str, df: DataFrame) -> None:
    """Log the first ``MAX_SHOWN_ROWS`` rows of a summary DataFrame."""
    rows = df.limit(MAX_SHOWN_ROWS + 1).collect()
    lines = [" | ".join(map(str, row)) for row in (df.columns, *rows[:MAX_SHOWN_ROWS])]
    log.info(
        "%s\n%s%s",
        title,
        "\n".join(lines),
        "\n..." if len(rows) > MAX_SHOWN_ROWS else "",
    )
