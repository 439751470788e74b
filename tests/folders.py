"""Where the test data lives: the folder named by TEST_DATA_DIR."""

from __future__ import annotations

import os

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_folder(scale: str) -> str:
    """The folder of raw tables at one scale, such as ``sf0.01``, or the ``odd`` copy."""
    return os.path.join(DATA_ROOT, scale)
