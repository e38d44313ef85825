from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, _key string, position int"


@pytest.fixture()
def documents(spark):
    """Build documents from (id, text) or (id, text, source), with extra columns named like internal ones."""
    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "a", len(r[1] or ""), "x", 7) for r in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build
