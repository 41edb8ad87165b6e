"""A fresh folder for the tables that an operator stores."""

from __future__ import annotations

import pytest

from clickpath.plans.storage import new_run_dir

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def run_dir(spark) -> str:
    return new_run_dir(spark, "test")


@pytest.fixture
def documents(spark):
    """Make a documents table from texts, or from (text, lang, source) rows."""

    def make(rows, first_id: int = 1):
        full = [r if isinstance(r, tuple) else (r, "en", "web") for r in rows]
        return spark.createDataFrame(
            [(first_id + i, t, lang, s, len(t or "")) for i, (t, lang, s) in enumerate(full)],
            DOCUMENTS,
        )

    return make
