"""Where the tests find the stored tables."""

from __future__ import annotations

import os


def data_dir(scale: str) -> str:
    """A stored-table folder under ``TEST_DATA_DIR`` (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)
